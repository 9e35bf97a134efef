"""Reports. The underlying transforms accept trips with the standard column names from tables, views or a database."""
