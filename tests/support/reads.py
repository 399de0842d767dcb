"""Count the rows that Spark tasks read from files."""

from collections.abc import Callable


def count_input_rows(spark, action: Callable[[], object]) -> int:
    """Run the action and return the total input rows of its stages, across all threads and streams."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
