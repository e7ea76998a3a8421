"""Helpers for inspecting shuffles in a physical plan."""

from tests.settings import changed_settings


def get_shuffle_schemas(df) -> list[str]:
    """Return the schema of each shuffle exchange in the DataFrame's physical plan."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        stack, schemas = [df.select("*")._jdf.queryExecution().executedPlan()], []
    while stack:
        node = stack.pop()
        schemas += [node.schema().catalogString()] * (node.nodeName() == "Exchange")
        stack += map(node.children().apply, range(node.children().size()))
    return schemas
