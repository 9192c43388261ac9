"""shopfloor: Spark-native cleaning, enrichment and reporting for manufacturing operations data.

The library reads a plant's production readings, maintenance log and operator roster, cleans them with
declarative rules, attaches each reading to its operator and to the maintenance window it falls in, and
reports maintenance, production and telemetry figures. Every step is a ``DataFrame -> DataFrame``
function built from Spark's own operators, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
