"""plantmart: a Spark-native warehouse for manufacturing and plant telemetry data.

Raw plant records (master data, production, quality checks, sensor readings,
maintenance logs, alerts and JSON payload documents) are cleaned with
declarative rules, shaped into a star schema of twelve dimensions and five
facts, analysed with reporting queries and exported as CSV.  Everything runs as
DataFrame plans so that Catalyst prunes, pushes down and distributes the work.
"""

__all__ = ["schemas", "session"]
