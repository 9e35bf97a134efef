"""Table maintenance jobs that handle reissued months, zone changes and small file buildup."""
