"""Impact analysis that compares proposed rule changes with the current rules before they are adopted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from domainsieve.config import Settings
from domainsieve.functions.nulls import all_not_null
from domainsieve.jobs.backtest import DOMAIN_SEGMENT_KEYS, backtest
from domainsieve.jobs.context import QuerySource, to_control_totals, report_totals
from domainsieve.jobs.discovery import VISIT_COLUMNS
from domainsieve.jobs.grading import best_grades, grade
from domainsieve.jobs.matching import RULE_COLUMNS, RuleMatcher
from domainsieve.jobs.sizing import size_traffic
from domainsieve.operators.joins import lookup_join
from domainsieve.operators.snapshots import materialize, snapshot
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs, collect_months, rules_from_rows

UNGRADED, ABSENT = "ungraded", "absent"
_SIDES = ("old", "new")


@dataclass(frozen=True)
class RuleEdits:
    """Rules to remove, matched by exact method or text, and ``(method, text, segment)`` rules to add to every month."""

    withdrawn_methods: Sequence[str] = ()
    withdrawn_texts: Sequence[str] = ()
    added: Sequence[tuple[str, str, str]] = ()

    def applied_to(self, rules: DataFrame) -> DataFrame:
        is_withdrawn = col("method").isin(*self.withdrawn_methods) | col("text").isin(
            *self.withdrawn_texts
        )
        added_rows = [
            (text, segment, month, method)
            for month in collect_months(rules)
            for method, text, segment in self.added
        ]
        return rules.filter(~is_withdrawn.eqNullSafe(True)).unionByName(
            rules_from_rows(rules.sparkSession, added_rows)
        )


PROPOSED_EDITS = RuleEdits(
    withdrawn_methods=("sh",),
    withdrawn_texts=("leisure",),
    added=(
        ("gws", "sport", "sport"),
        ("kw", "hotel", "travel"),
        ("kw", "bank", "banking"),
    ),
)


def _match_old_and_new_rules(inputs: Inputs, trial_rules: DataFrame) -> DataFrame:
    """Match visits against both rule sets in one pass over the raw tables, flagging them ``in_old`` and ``in_new``."""
    rule_sets = {"old": inputs["segment_rules"], "new": trial_rules}
    flag_aggs = [expr(f"bool_or(in_{side}) AS in_{side}") for side in _SIDES]
    flagged_rules = union_all(
        rules.withColumn(f"in_{side}", lit(True)) for side, rules in rule_sets.items()
    )
    rules = snapshot(flagged_rules.groupBy(*RULE_COLUMNS).agg(*flag_aggs))
    matches = (
        RuleMatcher(inputs.replacing(segment_rules=rules.rows))
        .all_matches()
        .filter(all_not_null("domainname"))
    )
    return materialize(
        lookup_join(matches, rules, RULE_COLUMNS)
        .groupBy(*VISIT_COLUMNS)
        .agg(*flag_aggs)
    )


def find_state_changes(
    inputs: Inputs, hits: DataFrame, trial_rules: DataFrame, settings: Settings
) -> DataFrame:
    """Find the domains and subscribers whose state changes under ``trial_rules``, per month and segment.

    A domain's state is its best grade, ``ungraded`` if it has none, or ``absent`` if it is not discovered for the
    segment. A subscriber's state is the best state among their domains.
    """
    visits = _match_old_and_new_rules(inputs, trial_rules)

    def compute_grades(side: str) -> DataFrame:
        backtested = backtest(
            visits.filter(f"in_{side}"), inputs["campaign_facts"], settings.campaigns
        )
        graded = grade(
            size_traffic(backtested, hits, settings.traffic), settings.grading
        )
        return best_grades(graded).withColumnRenamed("risk_group", f"{side}_grade")

    best_grade_aggs = [expr(f"min({side}_grade) AS {side}_grade") for side in _SIDES]
    graded = snapshot(
        union_all(map(compute_grades, _SIDES))
        .groupBy(*DOMAIN_SEGMENT_KEYS)
        .agg(*best_grade_aggs)
    )
    state_exprs = (
        f"coalesce(min(if(in_{side}, {side}_grade, NULL)), if(bool_or(in_{side}), '{UNGRADED}', '{ABSENT}'))"
        f" AS {side}_state"
        for side in _SIDES
    )
    return (
        lookup_join(visits, graded, DOMAIN_SEGMENT_KEYS, "left")
        .selectExpr(
            "*", "stack(2, 'domain', domainname, 'subscriber', id) AS (kind, name)"
        )
        .filter(all_not_null("name"))
        .groupBy("month", "segment", "kind", "name")
        .agg(*map(expr, state_exprs))
        .filter("old_state != new_state")
    )


def count_state_changes(changes: DataFrame) -> DataFrame:
    """Count the ``gained``, ``lost`` and ``regraded`` domains and subscribers per month and segment."""
    is_gained = col("old_state") == ABSENT
    is_lost = col("new_state") == ABSENT
    conditions = {
        "gained": is_gained,
        "lost": is_lost,
        "regraded": ~is_gained & ~is_lost,
    }
    return changes.groupBy("month", "segment", "kind").agg(
        *(count_if(c).alias(name) for name, c in conditions.items())
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str | QuerySource, edits: RuleEdits = PROPOSED_EDITS
) -> DataFrame:
    """List the domains and subscribers that would be gained, lost or regraded in each segment under the edited rules."""
    source = QuerySource.of(spark, data_dir)
    trial_rules = edits.applied_to(source.inputs["segment_rules"])
    changes = materialize(
        find_state_changes(
            source.inputs, source.earlier_hits(), trial_rules, source.settings
        )
    )
    report_totals(
        to_control_totals(
            expr("kind || 's of ' || segment"),
            count_state_changes(changes),
            "gained",
            "lost",
            "regraded",
        )
    )
    return changes
