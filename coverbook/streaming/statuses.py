"""Policy status change events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.text import normalize_code
from coverbook.operators.columns import union_all
from coverbook.operators.joins import IncrementalKeyFilter
from coverbook.operators.picking import latest_per_key
from coverbook.operators.sequences import OrderedGroups, previous
from coverbook.runtime import materialize
from coverbook.sources.feeds import FEED_ORDER
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.batches import MicroBatch, read_feed_stream, start

EVENTS_TABLE = "policy_status_events"
# Job state: for each policy, the row at which its current status began.
STATE_TABLE = "policy_statuses"


def watch_statuses(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Emit the status changes among the policy rows that arrive in ``inbox``, in feed order."""
    stream = statuses(read_feed_stream(warehouse.spark, "policy_feed", inbox))
    return start(warehouse, "statuses", stream, emit_changes, every, [EVENTS_TABLE])


def statuses(policies: DataFrame) -> DataFrame:
    """Return the rows that have a policy ID and status, with ``status`` normalized to a code."""
    non_null = policies.dropna(subset=["policy_id", "policy_status"])
    return non_null.select(
        "policy_id", *FEED_ORDER, normalize_code("policy_status").alias("status")
    )


def emit_changes(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append an event for each change in a batch of `statuses`, then update the state table.

    State is read only for the policies in the batch, and written only for those that change.
    """
    state = warehouse.find(STATE_TABLE)
    prior_state = batch.rows.limit(0)
    if state is not None:
        prior_state = materialize(
            IncrementalKeyFilter(batch.rows.select("policy_id")).affected(state)
        )
    combined = union_all([batch.rows.withColumn("is_new", lit(True)), prior_state])
    policy_groups = OrderedGroups("policy_id", FEED_ORDER, like=combined)
    with_previous = policy_groups.scan(combined, before=previous("status"))
    changes = with_previous.filter("before.status IS DISTINCT FROM status").drop(
        "before"
    )
    transitions = materialize(
        policy_groups.scan(changes, before=previous("status", "batch_date"))
    )

    events = transitions.filter("is_new AND before IS NOT NULL").selectExpr(
        "row_id",
        "policy_id",
        "batch_date AS changed_on",
        "before.status AS old_status",
        "status AS new_status",
        "datediff(batch_date, before.batch_date) AS days_in_old_status",
    )
    warehouse.append(EVENTS_TABLE, events, label=batch.label)
    new_state = latest_per_key(transitions, ["policy_id"], FEED_ORDER).select(
        *batch.rows.columns
    )
    if state is None:
        warehouse.append(STATE_TABLE, new_state, label=batch.label)
    else:
        warehouse.update(
            STATE_TABLE, prior_state, new_state, ["policy_id"], label=batch.label
        )
