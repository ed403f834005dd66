"""Learn a short list of interpretable rules that explain yield loss, using sequential covering.

Each iteration scores all candidates, selects the best and excludes the tests it covers, so later
rules explain different failures. Tests are scanned once and pre-aggregated by all attributes and
week. Each iteration then subtracts the counts covered by earlier rules.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_add,
    desc,
    inline,
    isnull,
    lead,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from yieldline.functions.dates import week_of_test
from yieldline.functions.measures import roll_up_counts, aggregate_counts
from yieldline.model import Model
from yieldline.operators.checks import any_of
from yieldline.schema import LINES, LOTS, PRODUCTS, STATIONS
from yieldline.sources.scratch import materialize

# A rule filters on one or two paired attributes or one single attribute, plus an optional week range.
_PAIRED_ATTRIBUTES = ("line_id", "product_id", "station_id", "shift_name")
_SINGLE_ATTRIBUTES = ("operator_code", "lot_id")
_ATTRIBUTES = (*_PAIRED_ATTRIBUTES, *_SINGLE_ATTRIBUTES)
_COUNTS = ("tested_units", "failed_units")

_DISPLAY_COLUMNS = {
    "line": "line_code",
    "product": "product_code",
    "station": "station_code",
    "shift": "shift_name",
    "operator": "operator_code",
    "lot": "lot_code",
}

# A week range starts where the failure rate begins to exceed _RANGE_LIFT times the base rate. To
# offset multiple comparisons, it must beat the all-time rule by _RANGE_PENALTY in log-likelihood.
_RANGE_LIFT = 1.5
_RANGE_PENALTY = 6.0

_RULE_SCHEMA = (
    "struct<rule_no:int,line_id:bigint,product_id:bigint,station_id:bigint,shift_name:string,"
    "operator_code:string,lot_id:bigint,start_date:date,end_date:date,tested_units:bigint,"
    "failed_units:bigint,score:double>"
)


def root_cause_rules(
    model: Model, max_rules: int = 5, min_score: float = 12
) -> DataFrame:
    """Return up to ``max_rules`` rules, best first, each scored on tests no earlier rule covers.

    ``score`` is the rule's log-likelihood gain; the default minimum exceeds the gain expected by
    chance among thousands of candidates. ``lift`` and ``excess_failures`` use the tests not covered
    by any rule as their baseline.
    """
    base_counts = aggregate_counts(model.tests, *_ATTRIBUTES, week_of_test())
    base_counts = materialize(base_counts.select(*_ATTRIBUTES, "week_start", *_COUNTS))
    test_count, failure_count = (
        roll_up_counts(base_counts.groupBy(), _COUNTS).fillna(0).first()
    )
    uncovered_counts = weekly_counts = materialize(_weekly_segment_counts(base_counts))
    rules: list[Row] = []
    while len(rules) < max_rules and 0 < failure_count < test_count:
        scored = _score(
            _candidates(uncovered_counts, failure_count / test_count),
            failure_count / test_count,
        )
        eligible = scored.filter(col("score") >= min_score)
        rule = eligible.orderBy(
            desc("score"), *_ATTRIBUTES, "start_date", "end_date"
        ).first()
        if rule is None:
            break
        rules.append(rule)
        uncovered_counts = _subtract_covered(
            weekly_counts,
            _weekly_segment_counts(
                base_counts.filter(any_of(map(_rule_condition, rules)))
            ),
        )
        test_count = test_count - rule.tested_units
        failure_count = failure_count - rule.failed_units
    return _describe_rules(model, rules, base_rate=failure_count / max(test_count, 1))


def _weekly_segment_counts(base_counts: DataFrame) -> DataFrame:
    """Aggregate weekly counts for every candidate segment; unconstrained attributes are null."""
    segments = [*combinations(_ATTRIBUTES, 1), *combinations(_PAIRED_ATTRIBUTES, 2)]
    grouping_sets = [[*segment, "week_start"] for segment in segments]
    return roll_up_counts(
        base_counts.groupingSets(grouping_sets, *_ATTRIBUTES, "week_start"), _COUNTS
    )


def _subtract_covered(weekly_counts: DataFrame, covered: DataFrame) -> DataFrame:
    signed_counts = weekly_counts.unionByName(
        covered.withColumns({name: -col(name) for name in _COUNTS})
    )
    remaining = roll_up_counts(
        signed_counts.repartition(*_ATTRIBUTES).groupBy(*_ATTRIBUTES, "week_start"),
        _COUNTS,
    )
    return remaining.filter(col("tested_units") > 0)


def _candidates(weekly_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return each segment's counts for all time and for the best week range ending in each week."""
    running_window = Window.partitionBy(*_ATTRIBUTES).orderBy("week_start")
    cum_tests = col("tests_so_far")
    cum_failures = col("failures_so_far")
    tests_before = cum_tests - col("tested_units")
    failures_before = cum_failures - col("failed_units")
    excess_before = failures_before - _RANGE_LIFT * base_rate * tests_before
    start = struct(
        excess_before, "week_start", tests_before.alias("n"), failures_before.alias("f")
    )
    weekly_counts = weekly_counts.withColumns(
        {
            "tests_so_far": F.sum("tested_units").over(running_window),
            "failures_so_far": F.sum("failed_units").over(running_window),
            "is_last": lead("week_start").over(running_window).isNull(),
        }
    ).withColumn("start", F.min(start).over(running_window))

    period_schema = (
        "struct<start_date:date,end_date:date,tested_units:bigint,failed_units:bigint>"
    )
    all_time = when(
        col("is_last"),
        struct(lit(None), lit(None), cum_tests, cum_failures).cast(period_schema),
    )
    in_range = struct(
        "start.week_start",
        date_add("week_start", 6),
        cum_tests - col("start.n"),
        cum_failures - col("start.f"),
    )
    return weekly_counts.select(
        *_ATTRIBUTES, inline(array(all_time, in_range.cast(period_schema)))
    )


def _score(candidates: DataFrame, base_rate: float) -> DataFrame:
    failures = col("failed_units")
    passes = col("tested_units") - col("failed_units")
    rate = failures / col("tested_units")
    gain = failures * log(rate / base_rate) + zeroifnull(
        passes * log((1 - rate) / (1 - base_rate))
    )
    penalty = when(isnull("start_date"), 0.0).otherwise(_RANGE_PENALTY)
    return candidates.filter(rate > base_rate).withColumn("score", gain - penalty)


def _rule_condition(rule: Row) -> Column:
    conditions = [
        col(name) == rule[name] for name in _ATTRIBUTES if rule[name] is not None
    ]
    if rule.start_date:
        start_date, end_date = (
            lit(str(day)).cast("date") for day in (rule.start_date, rule.end_date)
        )
        conditions.append(col("week_start").between(start_date, end_date))
    return reduce(and_, conditions)


def _describe_rules(model: Model, rules: list[Row], base_rate: float) -> DataFrame:
    rule_structs = (
        struct(*map(lit, (rule_no, *rule))).cast(_RULE_SCHEMA)
        for rule_no, rule in enumerate(rules, 1)
    )
    rules_df = model.tests.sparkSession.range(1).select(
        inline(array(*rule_structs).cast(f"array<{_RULE_SCHEMA}>"))
    )
    for dimension in (LINES, PRODUCTS, STATIONS, LOTS):
        (key,) = dimension.key
        lookup = model[dimension].filter(col(key).isin([rule[key] for rule in rules]))
        rules_df = rules_df.join(lookup.select(key, *dimension.unique), key, "left")

    terms = [
        concat(lit(f"{label} "), column) for label, column in _DISPLAY_COLUMNS.items()
    ]
    terms.append(concat(lit("from "), "start_date", lit(" to "), "end_date"))
    defect_rate = col("failed_units") / col("tested_units")
    return rules_df.select(
        "rule_no",
        concat_ws(", ", *terms).alias("rule"),
        *_DISPLAY_COLUMNS.values(),
        "start_date",
        "end_date",
        *_COUNTS,
        defect_rate.alias("defect_rate"),
        try_divide(defect_rate, lit(base_rate)).alias("lift"),
        (col("failed_units") - base_rate * col("tested_units")).alias(
            "excess_failures"
        ),
        "score",
    ).orderBy("rule_no")
