"""Edge case tests for each analysis, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import log, nan

import pytest

from domainsieve.analytics import (
    audiences,
    campaigns,
    grades,
    rules,
    targeting,
    traffic,
    tuning,
)
from domainsieve.analytics.combinations import compute_label_combination_funnels
from domainsieve.analytics.drift import compute_metric_drift
from domainsieve.analytics.rule_trials import (
    RuleEdits,
    count_state_changes,
    rule_change_impact,
)
from domainsieve.analytics.triggers import apply_frequency_cap, get_target_domain_hits
from domainsieve.config import HIGH, LOW, MID, GradeRule, GradingPolicy, Settings
from domainsieve.jobs import charts, report
from domainsieve.jobs.context import QuerySource
from domainsieve.jobs.grading import METRICS
from domainsieve.maintenance import audit
from domainsieve.sources.inputs import Inputs
from domainsieve.sources.schemas import (
    BACKTEST_SCHEMA,
    GRADED_SCHEMA,
    RAW_SCHEMAS,
    SEGMENT_VISITS_SCHEMA,
)
from tests.helpers import assert_rows, make_df, records

JAN, FEB = "202501", "202502"
NOON = datetime(2025, 1, 10, 12)


@pytest.fixture(scope="module")
def table(spark):
    """Return a factory that builds a table from values for the named columns. The month defaults to January."""
    schemas = {
        **RAW_SCHEMAS,
        "visits": SEGMENT_VISITS_SCHEMA,
        "backtest": BACKTEST_SCHEMA,
        "graded": GRADED_SCHEMA,
    }

    def build_table(name, columns="", *rows, **defaults):
        values = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return records(
            spark, schemas[name], values, **{"month": JAN, **defaults}
        ).coalesce(1)

    return build_table


@pytest.fixture(scope="module")
def funnels(spark):
    def build_funnels(*rows):
        schema = "month string, id string, sent long, clicked long, filledform long"
        return make_df(spark, schema, [(JAN, *row) for row in rows])

    return build_funnels


def tiles(tile):
    return {f"{metric}_ntile": tile for metric in METRICS}


@pytest.fixture(scope="module")
def matches(spark):
    rows = [("kw", "loan", "s", "u", "a")] * 2 + [
        ("kw", "loan", "s", "v", "a"),
        ("kw", "loan", "s", None, "b"),
    ]
    rows += [("web", "a", "s", "u", "a"), ("ws", "a", "t", "v", "a")]
    schema = "month string, method string, text string, segment string, id string, domainname string"
    return make_df(spark, schema, [(JAN, *row) for row in rows])


def test_rule_yield_counts_exclusive_pairs_within_each_segment(table, matches):
    segment_rules = table(
        "segment_rules", "method text segment", ("kw", "loan", "s"), ("sh", "dead", "s")
    )
    expected = [
        ("kw", "loan", "s", 2, 2, 1, 1),
        ("web", "a", "s", 1, 1, 1, 0),
        ("ws", "a", "t", 1, 1, 1, 1),
    ]
    expected += [("sh", "dead", "s", 0, 0, 0, 0)]
    assert_rows(
        rules.compute_rule_yield(segment_rules, matches).drop("month"), expected
    )


def test_method_overlap_treats_unknown_method_as_website_rule(matches):
    expected = [
        (JAN, "s", "kw+ws", 1, 1),
        (JAN, "s", "kw", 2, 2),
        (JAN, "t", "ws", 1, 1),
    ]
    assert_rows(rules.compute_method_overlap(matches), expected)


def test_largest_segment_of_multi_segment_domain_can_differ_from_assigned_segment(
    table,
):
    visits = table(
        "visits",
        "id segment domainname",
        *"usa uta vta usb vtb usc".split(),
        (None, "t", "c"),
    )
    result = rules.find_multi_segment_domains(
        visits, table("backtest", "domainname segment", "as")
    )
    assert_rows(
        result,
        [(JAN, "a", ["s", "t"], 2, "t", "s"), (JAN, "b", ["s", "t"], 2, "s", None)],
    )


def test_unmatched_domain_backtest_requires_a_lead_and_counts_distinct_visitors(
    table, funnels
):
    domain_visits = table(
        "domain_visits", "id domainname", *"ua ub ub vb wb vc".split()
    )
    subscriber_funnels = funnels(("u", 300, 3, 1), ("v", 200, 1, 0))
    result = rules.backtest_unmatched_domains(
        domain_visits, table("visits", "domainname", "a"), subscriber_funnels
    )
    assert_rows(result, [(JAN, "b", 3, 500, 4, 1, 20.0)])


def test_keyword_suggestion_requires_three_domains_and_half_of_matching_domains(table):
    rows = [
        ("s", "loan-a.io"),
        ("s", "LOAN.io"),
        ("s", "loan.loan.io"),
        ("t", "loan-b.io"),
        ("t", "loan-a.io"),
    ]
    existing_rules = table("segment_rules", "segment text", ("s", "loan"))
    result = rules.suggest_keywords(
        table("visits", "segment domainname", *rows), existing_rules
    )
    assert_rows(result, [("s", "loan", 3, 4, 0.75, True)])


def test_unmatched_name_variants_exclude_names_with_a_rule(table):
    segment_rules = table(
        "segment_rules", "method text", ("ws", "a.io"), ("ws", "A.io"), segment="s"
    )
    domain_visits = table(
        "domain_visits",
        "id domainname",
        ("u", "A.io"),
        ("u", "www.a.io."),
        (None, "www.a.io."),
    )
    result = rules.find_unmatched_name_variants(
        segment_rules,
        domain_visits,
        table("host_visits", "id server_hostname", ("u", "A.IO")),
    )
    assert_rows(result, [(JAN, "ws", "s", "a.io", "www.a.io.", 2, 1)])


def test_grade_transitions_require_consecutive_graded_months(table):
    rows = [
        (JAN, "a", HIGH),
        (JAN, "a", LOW),
        (JAN, "b", HIGH),
        (FEB, "a", MID),
        (FEB, "c", LOW),
        ("202504", "a", LOW),
    ]
    expected = [
        (FEB, HIGH, MID, 1, 0.5),
        (FEB, HIGH, "none", 1, 0.5),
        (FEB, "none", LOW, 1, 1.0),
    ]
    assert_rows(
        tuning.count_grade_transitions(
            table("graded", "month domainname risk_group", *rows)
        ),
        expected,
    )


@pytest.fixture(scope="module")
def out_of_time(table):
    """Holdout data: u visits a HIGH and a LOW domain and converts in February; v visits the LOW one and gets no ads."""
    graded = table(
        "graded",
        "month",
        [JAN],
        [FEB],
        domainname="a",
        segment="s",
        risk_group=HIGH,
        **tiles(9),
    )
    graded = graded.union(
        table("graded", "domainname", "b", segment="s", risk_group=LOW, **tiles(7))
    )
    rows = [(FEB, "prospect"), (FEB, "retarget"), (JAN, "prospect")]
    facts = table(
        "campaign_facts",
        "month campaign_type",
        *rows,
        id="u",
        sent=100,
        clicked=10,
        filledform=1,
    )
    return (
        table("visits", "id domainname", "ua", "ub", "vb", segment="s"),
        graded,
        facts,
    )


def test_holdout_funnels_group_visitors_by_best_grade(out_of_time):
    expected = [
        (JAN, HIGH, 1, 100, 10, 1, 0.1, 0.1, 100.0),
        (JAN, LOW, 1, None, None, None, 0.0, 0.0, 0.0),
    ]
    assert_rows(tuning.compute_holdout_funnels(*out_of_time), expected)


def test_stricter_thresholds_select_fewer_or_no_domains(out_of_time):
    expected = [
        (JAN, 7, 6, 2, 2, 100, 1),
        (JAN, 9, 6, 1, 1, 100, 1),
        (JAN, 10, 6, 0, 0, 0, 0),
    ]
    assert_rows(tuning.sweep_grade_thresholds(*out_of_time, [7, 9, 10], [6]), expected)


def test_traffic_bounds_sweep_supports_large_parameter_grids(table):
    backtest = table(
        "backtest",
        "domainname",
        "a",
        "b",
        segment="s",
        lead10k_all_prod=5.0,
        cvr_all_prod=0.1,
    )
    hits = table(
        "domain_hits",
        "domainname session_hit_cnt",
        ("a", 20),
        ("a", 100),
        ("b", 64),
        month="202412",
    )
    visits = table("visits", "id domainname", "ua", "ub", "vb", "wb", segment="s")
    expected_counts = [(2, 3)] * 64 + [(1, 1)] * 36 + [(0, 0)] * 30
    expected = [
        (JAN, min_hits, 5, 10, *counts)
        for min_hits, counts in enumerate(expected_counts, 1)
    ]
    assert_rows(
        tuning.sweep_traffic_bounds(visits, backtest, hits, range(1, 131), [5], [10]),
        expected,
    )


def test_audit_counts_row_reloaded_at_month_close_as_late_duplicate(table):
    rows = [
        ("u", "a", NOON),
        ("u", "a", datetime(2025, 2, 5)),
        (None, "A", NOON),
        ("u", "", NOON),
        ("u", None, NOON),
    ]
    result = audit.audit_table(
        table("domain_visits", "id domainname loaded_at", *rows), "domainname"
    ).first()
    counts = {
        "row_count": 5,
        "repeated_rows": 1,
        "late_rows": 1,
        "null_ids": 1,
        "missing_names": 2,
        "untidy_names": 1,
    }
    assert result.asDict() == {"month": JAN, **counts}


def test_coverage_requires_positive_hits_in_previous_month(table):
    rows = [("a", 5, "202412"), ("b", 0, "202412"), ("b", 5, JAN), ("c", 5, "202412")]
    domain_visits = table(
        "domain_visits", "id domainname", "ua", "ub", "ub", (None, "c")
    )
    hits = table("domain_hits", "domainname session_hit_cnt month", *rows)
    result = audit.find_coverage_gaps(
        domain_visits, table("domain_catalog", "domainname", "a", "b"), hits
    )
    assert_rows(result, [(JAN, "b", True, False, 2, 1), (JAN, "c", False, True, 1, 0)])


def test_gateway_detection_counts_distinct_domains(table):
    domain_visits = table(
        "domain_visits", "id domainname", *"ga gb gc gd ua ua ua ua ua vb".split()
    )
    facts = table(
        "campaign_facts",
        "id campaign_type sent",
        ("g", "prospect", 7),
        ("g", "retarget", 9),
    )
    assert_rows(
        audit.find_gateway_ids(domain_visits, facts, times_mean=2),
        [(JAN, "g", 4, 2.0, 7, None, None)],
    )


def test_product_group_totals_include_unknown_products_and_all_campaign_types(table):
    rows = [
        ("u", "abc_life1", 1),
        ("u", "abc_life2", 2),
        (None, "ABC_LIFE1", 4),
        ("v", None, None),
    ]
    result = campaigns.aggregate_by_product_group(
        table("campaign_facts", "id product sent", *rows, campaign_type="retarget")
    )
    assert_rows(
        result,
        [(JAN, "abc_life", 2, 1, 3, None, None), (JAN, "other", 2, 1, 4, None, None)],
    )


def test_input_summary_includes_months_from_either_input(table):
    visits = table("visits", "id domainname", "ua", "ub", (None, "c"))
    facts = table("campaign_facts", "id", "u", month=FEB)
    result = campaigns.summarize_inputs(
        visits, facts, table("scored_universe", "id", "u", "u", "v", [None])
    )
    assert_rows(result, [(JAN, 2, 1, 3, 0, None, 2), (FEB, 0, 0, 0, 1, None, 2)])


def test_lift_by_score_excludes_null_and_nan_scores(table, funnels):
    universe = table(
        "scored_universe",
        "id score",
        ("u", 0.1),
        ("u", 0.9),
        ("v", 0.5),
        ("v", nan),
        ("w", None),
    )
    totals = funnels(("u", 100, 0, 3), ("v", 100, 0, 1), ("w", 100, 0, 9)).drop("month")
    expected = [
        (1, 1, 0.5, 0.5, 100, 1, 100.0, 0.5),
        (2, 1, 0.9, 0.9, 100, 3, 300.0, 1.5),
    ]
    assert_rows(campaigns.compute_lift_by_score(universe, totals), expected)


def test_segment_lift_counts_distinct_subscribers_and_uses_overall_baseline(table):
    rows = [("u", 100, 10, 2), ("v", 300, 0, 0), (None, 900, 0, 0)]
    facts = table(
        "campaign_facts", "id sent clicked filledform", *rows, campaign_type="prospect"
    )
    result = campaigns.compute_segment_lift(
        table("visits", "id domainname", "ua", "ub", "wa", segment="s"), facts
    )
    assert_rows(result, [(JAN, "s", 2, 100, 10, 2, 0.1, 0.2, 200.0, 4.0)])


def test_cube_level_distinguishes_null_product_from_subtotal(table):
    facts = table(
        "campaign_facts", "product sent", ("p", 1), (None, 2), id="u", campaign_type="c"
    )
    result = campaigns.build_segment_cube(
        table("visits", "id domainname", "ua", "ub", segment="s"), facts
    )
    expected = [
        ("both", "p", "c", 1, 1),
        ("both", None, "c", 1, 2),
        ("product", "p", None, 1, 1),
    ]
    expected += [
        ("product", None, None, 1, 2),
        ("campaign_type", None, "c", 1, 3),
        ("total", None, None, 1, 3),
    ]
    assert_rows(
        result.select("level", "product", "campaign_type", "subscribers", "sent"),
        expected,
    )


def test_attribution_splits_leads_across_domains_not_segments(table, funnels):
    visits = table("visits", "id domainname segment", "uas", "uat", "ubs", "vas", "wbs")
    result = campaigns.attribute_leads(
        visits, funnels(("u", 9, 9, 3), ("v", 9, 9, 1), ("w", 9, 9, -1))
    )
    assert_rows(result, [(JAN, "a", 2, 4, 2.5, 1), (JAN, "b", 1, 3, 1.5, 0)])


def test_confidence_ranking_prefers_larger_sample_at_equal_rate(table):
    rows = [("lucky", 1, 1), ("sound", 99, 99), ("impossible", 1, 2)]
    backtest = table(
        "backtest", "domainname sent_all_prod filledform_all_prod", *rows, segment="s"
    )
    result = campaigns.shortlist_domains_by_confidence(backtest, z=1).select(
        "rank", "domainname", "lead10k_lower"
    )
    assert_rows(result, [(1, "sound", 9900.0), (2, "lucky", 5000.0)])


def test_subscriber_counts_as_contacted_only_if_sent_ads_in_same_month(table):
    facts = table(
        "campaign_facts",
        "id sent month",
        ("u", 5, JAN),
        ("v", 0, JAN),
        ("v", 5, FEB),
        ("w", 5, JAN),
    )
    visits = table("visits", "id", *"uuvwx", segment="s")
    universe = table("scored_universe", "id", *"uvv")
    assert_rows(
        audiences.compute_audience_coverage(visits, facts, universe),
        [(JAN, "s", 4, 2, 2, 1, 0.5)],
    )


def test_audience_overlap_includes_disjoint_segments(table):
    result = audiences.compute_audience_overlap(
        table("visits", "id segment", "ur", "vr", "us", "us", "wt", (None, "t"))
    )
    assert_rows(
        result.drop("month"),
        [("r", "s", 2, 1, 1, 0.5), ("r", "t", 2, 1, 0, 0.0), ("s", "t", 1, 1, 0, 0.0)],
    )


def test_retention_after_gap_month_counts_returning_members_and_no_churn(table):
    rows = [("202412", "u"), ("202412", "v"), (JAN, "u"), (JAN, "w"), ("202503", "u")]
    result = audiences.compute_audience_retention(
        table("visits", "month id", *rows, segment="s")
    ).drop("segment")
    assert_rows(
        result,
        [("202412", 2, 0, 2, 0, 0), (JAN, 2, 1, 1, 0, 1), ("202503", 1, 0, 0, 1, 0)],
    )


def test_host_maps_to_longest_catalog_suffix_on_label_boundary(table):
    rows = [
        ("u", "WWW.a.io:80"),
        ("v", "www.a.io."),
        ("u", "m.shop.a.io"),
        ("u", "nota.io"),
        ("u", None),
    ]
    catalog = table("domain_catalog", "domainname", ["a.io"], ["shop.a.io"])
    result = traffic.aggregate_traffic_by_domain(
        table("host_visits", "id server_hostname", *rows), catalog
    )
    assert_rows(
        result,
        [(JAN, "a.io", 2, 1, 2), (JAN, "shop.a.io", 1, 1, 1), (JAN, None, 2, 1, 1)],
    )


def test_peak_hour_tie_resolves_to_earliest_hour(table):
    timestamps = (
        [NOON + timedelta(minutes=minute)] for minute in (-1, 0, 59, 60, 61, 61)
    )
    result = traffic.find_peak_hours(
        table("domain_visits", "visit_ts", *timestamps, [None], domainname="a")
    )
    assert_rows(result, [(JAN, "a", 5, 3, NOON, 2, 144.0)])


def test_incremental_reach_counts_subscriber_only_at_highest_tile(table):
    graded = table(
        "graded",
        "domainname lead10k_all_prod_ntile",
        ("a", 9),
        ("a", 2),
        ("b", 5),
        ("c", 3),
        segment="s",
    )
    visits = table(
        "visits", "id domainname", "ua", "ub", "vb", (None, "c"), segment="s"
    )
    result = targeting.compute_reach_by_tile(visits, graded)
    assert_rows(
        result, [(JAN, 9, 1, 1, 1, 1), (JAN, 5, 1, 2, 1, 2), (JAN, 3, 1, 0, 0, 2)]
    )


def test_attrition_counts_distinct_domains_per_stage(table):
    visits = table("visits", "id domainname segment", "uas", "vas", "ubs", "ucs", "uat")
    graded = table("graded", "risk_group", [MID], [LOW], domainname="a", segment="s")
    result = grades.compute_attrition(
        visits, table("backtest", "domainname", "a", "b", segment="s"), graded
    )
    assert_rows(result, [(JAN, "s", 3, 2, 1, 0, 1, 0), (JAN, "t", 1, 0, 0, 0, 0, 0)])


def test_near_miss_caused_by_name_tiebreak_is_flagged_as_tied(table):
    rows = [("a", MID, 3, 7), ("b", MID, 4, 7), ("c", HIGH, 4, 8), ("d", MID, 2, 6)]
    graded = table(
        "graded",
        "domainname risk_group filledform_all_prod filledform_all_prod_ntile",
        *rows,
        **tiles(9),
    )
    result = grades.find_near_misses(graded).select(
        "domainname", "next_group", "value", "needed", "is_tied"
    )
    assert_rows(result, [("a", HIGH, 3.0, 4.0, False), ("b", HIGH, 4.0, 4.0, True)])


@pytest.fixture(scope="module")
def graded(table):
    rows = [
        ("a", "s", HIGH, 1, 0.1, 0.5, 2.0, 1.0),
        ("b", "s", LOW, 3, None, 0.5, 8.0, 4.0),
    ]
    return table("graded", " ".join(["domainname segment risk_group", *METRICS]), *rows)


def test_group_profile_ignores_null_rates(graded):
    expected_stats = (
        2.0,
        1,
        3,
        0.1,
        0.1,
        0.1,
        0.5,
        0.5,
        0.5,
        5.0,
        2.0,
        8.0,
        2.5,
        1.0,
        4.0,
    )
    assert_rows(
        report.profile_by_group(graded, "segment"), [(JAN, "s", 2, *expected_stats)]
    )


def test_variance_of_single_value_is_null(graded):
    assert_rows(
        report.compute_overall_spread(graded),
        [(JAN, 2.0, 2.0, 0.1, None, 0.5, 0.0, 5.0, 18.0)],
    )


def test_swarm_points_include_null_rates(graded):
    result = (
        charts.swarm_points(graded)
        .filter("domainname = 'b'")
        .select("risk_group", "metric", "value")
    )
    assert_rows(
        result,
        [
            (LOW, "ctr_all_prod", None),
            (LOW, "cvr_all_prod", 0.5),
            (LOW, "lead10k_all_prod", 8.0),
        ],
    )


def test_levels_are_counted_per_dimension(graded):
    expected = [
        (JAN, "risk_group", HIGH, 1),
        (JAN, "risk_group", LOW, 1),
        (JAN, "segment", "s", 2),
    ]
    assert_rows(charts.level_counts(graded), expected)


def test_drift_assigns_boundary_value_to_lower_bin(table):
    rows = [
        (JAN, "a", 1.0),
        (JAN, "b", 1.0),
        (JAN, "c", None),
        (FEB, "a", 1.0),
        (FEB, "b", 2.0),
        ("202504", "a", 9.0),
    ]
    psi = (1 / 2 - 5 / 6) * log(3 / 5) + (1 / 2 - 1 / 6) * log(3)
    assert_rows(
        compute_metric_drift(table("graded", "month domainname tps", *rows)),
        [(FEB, "tps", 2, 2, psi, 0.5)],
    )


@pytest.mark.parametrize("busy_hits", [1, 100])
def test_suppressed_hit_does_not_extend_cooldown(table, busy_hits):
    def at_hour(hours):
        return NOON + timedelta(hours=hours)

    graded_domains = table(
        "graded",
        "domainname risk_group",
        ("a", MID),
        ("b", HIGH),
        ("c", LOW),
        month="202412",
        segment="s",
    )
    visit_offsets = [
        ("a", -400),
        ("c", -1),
        ("a", 0),
        ("b", 0),
        ("b", 0),
        ("a", 167),
        ("a", 168),
        ("b", 400),
        ("a", 600),
    ]
    rows = [("u", domain, at_hour(hours)) for domain, hours in visit_offsets] + [
        ("v", "a", at_hour(1))
    ]
    hits = get_target_domain_hits(
        table("domain_visits", "id domainname visit_ts", *rows),
        targeting.select_target_domains(graded_domains),
    )
    expected = [
        ("u", at_hour(0), "b", 2),
        ("u", at_hour(168), "a", 0),
        ("u", at_hour(400), "b", 0),
        ("v", at_hour(1), "a", 0),
    ]
    assert_rows(
        apply_frequency_cap(hits, busy_hits=busy_hits).drop("segment", "risk_group"),
        expected,
    )


def test_subscriber_with_all_labels_counts_only_toward_frequent_combinations(
    table, funnels
):
    rows = [
        *"ua ua ub va vb wa wc".split(),
        *(("gateway", chr(code)) for code in range(48, 123)),
    ]
    result = compute_label_combination_funnels(
        table("label_visits", "id label", *rows),
        funnels(("u", 50, 1, 1), ("w", 0, 0, 1)),
        2,
    )
    expected = [
        (["a"], 4, 50, 2, 400.0),
        (["b"], 3, 50, 1, 200.0),
        (["a", "b"], 3, 50, 1, 200.0),
    ]
    assert_rows(
        result.drop("month"),
        [*expected, (["c"], 2, 0, 1, None), (["a", "c"], 2, 0, 1, None)],
    )


def test_rule_edits_recompute_tiles_and_report_gains_losses_and_regrades(spark, table):
    tables = {
        "segment_rules": table(
            "segment_rules", "text", "a", "b", [None], method="ws", segment="s"
        ),
        "domain_visits": table(
            "domain_visits", "id domainname", "ua", "vb", "vc", (None, "c")
        ),
        "campaign_facts": table(
            "campaign_facts",
            "id",
            *"uv",
            campaign_type="c",
            sent=5000,
            clicked=10,
            filledform=1,
        ),
        "domain_hits": table(
            "domain_hits",
            "domainname",
            "a",
            "b",
            month="202412",
            session_hit_cnt=100_000,
        ),
    }
    settings = Settings(grading=GradingPolicy(rules=[GradeRule(HIGH, 2, 2, 2, 2, 2)]))
    source = QuerySource(Inputs(spark, table).replacing(**tables), settings=settings)
    changes = rule_change_impact(
        spark, source, RuleEdits(withdrawn_texts=["a"], added=[("ws", "c", "s")])
    )
    expected = [
        ("domain", "a", LOW, "absent"),
        ("domain", "b", HIGH, LOW),
        ("domain", "c", "absent", "ungraded"),
    ]
    expected += [("subscriber", "u", LOW, "absent"), ("subscriber", "v", HIGH, LOW)]
    assert_rows(changes.drop("month", "segment"), expected)
    assert_rows(
        count_state_changes(changes),
        [(JAN, "s", "domain", 1, 1, 1), (JAN, "s", "subscriber", 0, 1, 1)],
    )
    assert rule_change_impact(spark, source, RuleEdits()).isEmpty()
