"""Match failures with passing retests, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from yieldline.functions.dates import time_bucket
from yieldline.functions.measures import is_failed, is_passed
from yieldline.functions.periods import get_overlapping_months
from yieldline.operators.ordering import with_running_aggregate
from yieldline.parameters import require_positive
from yieldline.plans.loading.parsing import select_test_attempts
from yieldline.schema import RAW_RESULTS, Table
from yieldline.session import run_concurrently
from yieldline.sources.scratch import materialize
from yieldline.sources.warehouse import Warehouse
from yieldline.streaming.runner import create_warehouse_writer

RECOVERY_INPUT = RAW_RESULTS.narrowed("serial_number", "tested_at_text", "outcome_text")

FAILURES = Table(
    "failure_recovery",
    {
        "serial_number": "string",
        "failed_at": "timestamp_ntz",
        "recovered_at": "timestamp_ntz",
        "recovered": "boolean",
    },
    key=("serial_number", "failed_at"),
    month_of="failed_at",
)

# Passes are persisted so that late-arriving failures can be matched against them.
PASSES = Table(
    "seen_passes",
    {"serial_number": "string", "tested_at": "timestamp_ntz"},
    month_of="tested_at",
)


def track_recovery(
    warehouse: Warehouse, raw_stream: DataFrame, within_hours: float = 24
) -> DataStreamWriter:
    """Maintain the table of failures, each with its unit's next pass within ``within_hours``.

    A batch reads only nearby month partitions and looks up only the rows close in time to its own.
    This avoids repeatedly matching the long history of a placeholder serial number.
    """
    require_positive(within_hours=within_hours)
    max_delay = timedelta(hours=within_hours)

    def match_retests(snapshot: Warehouse, batch: DataFrame) -> None:
        attempts = materialize(select_test_attempts(batch))
        new_passes, new_failures = (
            attempts.filter(f).drop("outcome") for f in (is_passed(), is_failed())
        )
        months = get_overlapping_months(attempts, "tested_at", "tested_at", max_delay)
        existing_failures = snapshot.read_or_empty(FAILURES, months)
        affected = _find_rows_in_adjacent_slots(
            existing_failures, "failed_at", new_passes, max_delay, -1
        )
        failures = materialize(
            new_failures.union(affected.select(*FAILURES.key)).distinct()
        )
        all_passes = snapshot.read_or_empty(PASSES, months).union(new_passes)
        passes = _find_rows_in_adjacent_slots(
            all_passes, "tested_at", failures, max_delay, 1
        ).distinct()
        run_concurrently(
            snapshot.spark,
            lambda: snapshot.upsert(
                FAILURES, _with_next_pass(failures, passes, max_delay)
            ),
            lambda: snapshot.append({PASSES: new_passes}),
        )

    return create_warehouse_writer(raw_stream, warehouse, FAILURES, match_retests)


def _find_rows_in_adjacent_slots(
    existing: DataFrame,
    time_col: str,
    new_rows: DataFrame,
    slot_size: timedelta,
    offset: int,
) -> DataFrame:
    """Semi-join ``existing`` to ``new_rows`` on serial number and the same or offset time slot."""
    slot = time_bucket(col("tested_at"), slot_size)
    join_keys = new_rows.select(
        "serial_number", explode(array(slot, slot + offset)).alias("slot")
    )
    with_slot = existing.withColumn("slot", time_bucket(col(time_col), slot_size))
    return with_slot.join(join_keys, ["serial_number", "slot"], "left_semi").select(
        *existing.columns
    )


def _with_next_pass(
    failures: DataFrame, passes: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add each failure's next pass, using a running minimum per serial in descending time order."""
    tested_at = col("tested_at")
    events = failures.withColumn("failed", lit(True))
    events = events.union(passes.withColumn("failed", lit(False)))
    events_with_next_pass = with_running_aggregate(
        events,
        keys=["serial_number"],
        order=[tested_at.desc(), desc("failed")],
        chunk=-time_bucket(tested_at, timedelta(hours=1)),
        values={"next_pass": when(~col("failed"), tested_at)},
        combine=F.min,
    )
    recovered_at = when(
        col("next_pass") <= tested_at + lit(max_delay), col("next_pass")
    )
    return (
        events_with_next_pass.filter("failed")
        .select(
            "serial_number",
            tested_at.alias("failed_at"),
            recovered_at.alias("recovered_at"),
        )
        .withColumn("recovered", isnotnull("recovered_at"))
    )
