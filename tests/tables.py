"""Small hand-built extracts: rows give only the columns a test cares about;
every other declared column is null."""

from depotlens.sources.schemas import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(filled, schema)
