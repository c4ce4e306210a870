"""Data lake catalog: object inventories, file schemas, table registration and SQL queries."""
