"""Small raw tables covering edge cases. All IDs, names and data quality issues are synthetic.

The data is skewed: one subscriber and one domain each account for a third of the rows. It includes nulls in nullable
columns, duplicates, late rows, a missing month, and strings with wildcards, quotes, newlines and non-ASCII characters.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from domainsieve.functions.months import shift_month

MONTHS = ("202411", "202412", "202501", "202502", "202504")
SEGMENTS = (
    "money",
    "Money",
    "home, garden",
    "études",
    ' a "b" ',
    "",
    "\U0001f600",
    "￿",
    None,
)
PLAIN_DOMAINS = tuple(
    f"{word}-{n}.test"
    for word in ("loan", "sofa", "play", "trip", "news")
    for n in range(9)
)
EDGE_CASE_DOMAINS = (
    "LOAN-1.TEST",
    " loan-2.test",
    "loan-3.test.",
    "sub.loan-4.test",
    "café.test",
    "café.test",
    "100%_off.test",
    'loan,"quoted"\\.test',
    "loan\nbreak.test",
    "loan\U0001f600.test",
    "loan￿.test",
    "Kloan.test",
    "",
    None,
)
LABELS = (
    "money/loans",
    " MONEY/loans",
    "home/used-cars",
    "home/used_cars; money/tax",
    "motor/new\ndealers",
    "back\\slash (a+b)",
    "fun/\U0001f600!",
    "/untitled",
    "",
    None,
)
RULE_TEXTS = {
    "gws": (
        "money",
        "used_cars",
        "motor%dealers",
        "k\\sl%(a+b)",
        "n/_!",
        "_\U0001f600!",
        "nothing",
        None,
    ),
    "kw": ("loan", "sofa", "café", "%_", "LOAN", None),
    "ws": ("play-0.test", "loan-0.test", "play-1.test ", "", None),
    "web": ("trip-0.test",),
    "sh": ("www.loan-0.test", "play-2.test", None),
}
PRODUCTS = (
    "abc_life1",
    "abc_life1_free",
    "abc_life3_free",
    "abc_life1_free ",
    "ABC_LIFE2",
    "abc_health3",
    None,
)
CAMPAIGN_TYPES = (
    "prospect",
    "prospect",
    "welcome",
    "welcome",
    "retarget",
    "Retarget",
    None,
)
HIT_COUNTS = (
    None,
    0,
    -5,
    12_960,
    51_839,
    51_840,
    71_280_000,
    71_280_001,
    *[300_000] * 6,
    *[900_000] * 6,
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ids = [f"id{n:02d}" for n in range(60)] + ["", None]
    domains = PLAIN_DOMAINS + EDGE_CASE_DOMAINS

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def get_month_start(month):
        return datetime(int(month[:4]), int(month[4:]), 1)

    def make_loaded_at(month):
        cutoff = get_month_start(shift_month(month, 1)) + timedelta(days=4)
        return cutoff + timedelta(
            microseconds=rng.choice([0, 40 * 86400 * 10**6, *range(-30, 0)])
        )

    def make_visit_ts(month):
        offset = timedelta(
            minutes=30 * rng.randrange(-8, 70),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        return None if rng.random() < 0.03 else get_month_start(month) + offset

    def make_hostname():
        domain = sample_skewed(domains)
        return domain and rng.choice(
            ["", "www.", "IMG.a.", " x"]
        ) + domain + rng.choice(["", "", ".", ".:80", ":8. "])

    def make_domain_list():
        extra_domains = [
            rng.choice([None, "", "cdn.test"])
            for _ in range(rng.choice([0] * 30 + [1, 2]))
        ]
        return rng.choice(
            [
                None,
                [],
                *[[sample_skewed(domains[:27] + EDGE_CASE_DOMAINS), *extra_domains]]
                * 20,
            ]
        )

    def generate_rows(rows_per_month, make_row):
        rows = [make_row(month) for month in MONTHS for _ in range(rows_per_month)]
        return rows + rng.sample(rows, len(rows) // 20)

    def make_hit_count_row(month):
        return (
            rng.choice(domains),
            rng.choice(HIT_COUNTS),
            shift_month(month, -1),
            make_loaded_at(month),
        )

    def make_campaign_row(month):
        sent = rng.choice([None, 0, -300, *[1000, 2000, 5000] * 4])
        clicked = rng.choice([None, 0, 10, 10, 30, 50])
        filledform = rng.choice([None, -1, 0, 0, 1, 1, 2, 3])
        product_and_type = rng.choice(PRODUCTS), rng.choice(CAMPAIGN_TYPES)
        return (
            sample_skewed(ids),
            *product_and_type,
            sent,
            clicked,
            filledform,
            month,
            make_loaded_at(month),
        )

    visits = generate_rows(
        400,
        lambda m: (
            sample_skewed(ids),
            sample_skewed(domains),
            m,
            make_visit_ts(m),
            make_loaded_at(m),
        ),
    )
    subdomain_visits = [
        (subscriber_id, f"static.{domain}", *rest)
        for subscriber_id, domain, *rest in visits[::2]
        if domain in PLAIN_DOMAINS[:5]
    ]
    rules = [
        (
            text,
            rng.choice(SEGMENTS) if rng.random() < 0.3 else SEGMENTS[index],
            month,
            method,
        )
        for month in MONTHS
        for method, texts in RULE_TEXTS.items()
        for index, text in enumerate(texts)
    ]
    return {
        "domain_visits": visits + subdomain_visits,
        "host_visits": generate_rows(
            150, lambda m: (sample_skewed(ids), make_hostname(), m, make_loaded_at(m))
        ),
        "label_visits": generate_rows(
            200,
            lambda m: (
                sample_skewed(ids),
                make_domain_list(),
                sample_skewed(LABELS),
                m,
                make_loaded_at(m),
            ),
        ),
        "domain_catalog": generate_rows(
            120, lambda m: (rng.choice(domains), m, make_loaded_at(m))
        ),
        "domain_hits": generate_rows(120, make_hit_count_row),
        "campaign_facts": generate_rows(160, make_campaign_row),
        "scored_universe": [
            (rng.choice(ids), rng.choice([None, 0.1, 0.5, 0.5, 0.9])) for _ in range(70)
        ],
        "segment_rules": rules + rules[:5],
    }
