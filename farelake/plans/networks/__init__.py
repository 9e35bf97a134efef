"""Graph analysis of the zones and bases connected by trips."""
