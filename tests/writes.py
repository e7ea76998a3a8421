"""Helpers for inspecting the physical plans of writes executed by a Spark session."""


def get_write_plans(spark, output_dir) -> list[str]:
    """Return the physical plans of recent writes to `output_dir` or its subdirectories."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 50, 0), 50
    )
    plans = (
        recent_executions.apply(n).physicalPlanDescription()
        for n in range(recent_executions.size())
    )
    return [plan for plan in plans if f"Arguments: file:{output_dir}" in plan]
