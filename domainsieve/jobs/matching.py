"""Match segment rules to visits.

Each rule applies to rows from the same month and uses one of four methods:

* ``gws``: the category label contains the rule text, where ``%`` and ``_`` are wildcards;
* ``kw``: the domain is in the catalog and contains the rule text as a literal substring;
* ``sh``: the server hostname equals the rule text;
* ``ws``, and any unknown method: the domain equals the rule text.

Comparisons are sensitive to case, whitespace and Unicode normalization form.

Text matching runs on the distinct labels and the catalog rather than on every visit. The results are then
equi-joined to the visits, so the join cost does not depend on the number of rules.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from domainsieve.functions.names import (
    first_domain_from_array,
    longest_literal,
    wildcard_regex,
)
from domainsieve.operators.joins import (
    fits_broadcast,
    likely_matches,
    lookup_join,
    flag_new_rows,
    replicated_join,
)
from domainsieve.operators.snapshots import Snapshot, snapshot
from domainsieve.sources.frames import union_all
from domainsieve.sources.inputs import Inputs

LABEL, KEYWORD, HOSTNAME, WEBSITE = METHODS = ("gws", "kw", "sh", "ws")
RULE_COLUMNS = ("month", "method", "text", "segment")
MATCH_COLUMNS = (*RULE_COLUMNS, "id", "domainname")


def effective_method() -> Column:
    """Return a rule's matching method, defaulting to ``WEBSITE`` if it is null or unknown."""
    return expr(
        f"if(method IN ('{LABEL}', '{KEYWORD}', '{HOSTNAME}'), method, '{WEBSITE}')"
    )


class RuleMatcher:
    """Finds the visits that match each rule. Results have the ``MATCH_COLUMNS`` and may contain duplicates.

    The visit tables may be streaming DataFrames.
    """

    def __init__(self, inputs: Inputs):
        self._inputs = inputs
        self._rules = snapshot(
            inputs["segment_rules"].selectExpr(*RULE_COLUMNS).distinct()
        )

    @property
    def rules(self) -> DataFrame:
        """All distinct rules, including invalid ones."""
        return self._rules.rows

    def rules_of(self, method: str) -> DataFrame:
        """Return the rules for ``method`` that have non-null text."""
        return self.rules.filter(effective_method() == method).filter(
            "text IS NOT NULL"
        )

    def all_matches(self) -> DataFrame:
        """Union the matches from all four methods."""
        return union_all(
            [
                self.by_label().drop("domain_list"),
                self._by_keyword_or_website(),
                self.by_hostname(),
            ]
        )

    def by_label(self) -> DataFrame:
        """Return label matches with both the visit's first domain and its full ``domain_list``."""
        visits = self._inputs["label_visits"].selectExpr(
            "month", "id", "label", "domainname AS domain_list"
        )
        matches = self._label_matches(visits).withColumn(
            "domainname", first_domain_from_array("domain_list")
        )
        return matches.selectExpr(*MATCH_COLUMNS, "domain_list")

    def by_keyword(self) -> DataFrame:
        """Return visits to catalog domains that contain a keyword."""
        visits = self._domain_visits()
        if not fits_broadcast(self._domains):
            # Matching keywords directly on the visits is cheaper than shuffling all the non-matching rows.
            if not visits.isStreaming:
                return self._with_keyword_rules(
                    self._on_keyword_domains(visits)
                ).selectExpr(*MATCH_COLUMNS)
            visits = self._with_keyword_rules(visits).selectExpr(*visits.columns)
        return _match_names(visits, self._domains.part(self.keyword_domains()))

    def by_website(self) -> DataFrame:
        """Return visits to the domains listed in website rules."""
        return _match_names(
            self._domain_visits(), self._rules.part(self._listed(WEBSITE))
        )

    def by_hostname(self) -> DataFrame:
        """Return connections to the hosts listed in hostname rules, with the hostname as ``domainname``."""
        visits = self._inputs["host_visits"].selectExpr(
            "month", "id", "server_hostname AS domainname"
        )
        return _match_names(visits, self._rules.part(self._listed(HOSTNAME)))

    def keyword_domains(self) -> DataFrame:
        """Return one row per keyword rule and catalog domain that contains its keyword."""
        return self._domains.rows.filter(col("method") == KEYWORD)

    @cached_property
    def _domains(self) -> Snapshot:
        """Lookup table of keyword and website rules and their matching domains."""
        catalog_matches = self._with_keyword_rules(
            self._inputs["domain_catalog"].selectExpr("month", "domainname")
        )
        return snapshot(catalog_matches.unionByName(self._listed(WEBSITE)).distinct())

    def _by_keyword_or_website(self) -> DataFrame:
        """Match keyword and website rules, sharing one scan of the visits if the domain lookup can be broadcast."""
        if fits_broadcast(self._domains):
            return _match_names(self._domain_visits(), self._domains)
        return self.by_keyword().unionByName(self.by_website())

    def _on_keyword_domains(self, visits: DataFrame) -> DataFrame:
        """Filter visits to ``keyword_domains`` with a Bloom filter, then remove false positives with an anti join."""
        join_keys = ["month", "domainname"]
        domain_keys = self.keyword_domains().select(*join_keys)
        candidates = likely_matches(
            visits.filter("domainname IS NOT NULL"), domain_keys, join_keys
        )
        false_positives = (
            flag_new_rows(candidates.select(*join_keys), domain_keys)
            .filter("is_new")
            .select(*join_keys)
        )
        return lookup_join(
            candidates, snapshot(false_positives), join_keys, "left_anti"
        )

    def _label_matches(self, visits: DataFrame) -> DataFrame:
        """Match labels via a broadcast lookup, falling back to per-visit matching for streams or oversized lookups."""
        if not visits.isStreaming:
            label_lookup = snapshot(
                self._with_label_rules(visits.selectExpr("month", "label").distinct())
            )
            if fits_broadcast(label_lookup):
                return lookup_join(visits, label_lookup, ["month", "label"])
        return self._with_label_rules(visits)

    def _with_label_rules(self, df: DataFrame) -> DataFrame:
        """Join each row of ``df`` to every label rule that matches its ``label``."""
        rules = self.rules_of(LABEL).withColumns(
            {"piece": longest_literal("text"), "regex": wildcard_regex("text")}
        )
        candidates = replicated_join(df, self._rules.part(rules), ["month"])
        # The substring check is sufficient for rules without wildcards and short-circuits the regex for most rows.
        return candidates.filter(
            "contains(label, piece) AND (piece = text OR label RLIKE regex)"
        ).drop("piece", "regex")

    def _with_keyword_rules(self, df: DataFrame) -> DataFrame:
        """Join each row of ``df`` to every keyword rule whose text occurs in its ``domainname``."""
        keyword_rules = self._rules.part(self.rules_of(KEYWORD))
        return replicated_join(df, keyword_rules, ["month"]).filter(
            "contains(domainname, text)"
        )

    def _listed(self, method: str) -> DataFrame:
        return self.rules_of(method).selectExpr("*", "text AS domainname")

    def _domain_visits(self) -> DataFrame:
        return self._inputs["domain_visits"].selectExpr("month", "id", "domainname")


def _match_names(visits: DataFrame, lookup: Snapshot) -> DataFrame:
    if not (fits_broadcast(lookup) or visits.isStreaming):
        # The join has to shuffle the visits, so deduplicate them on the map side first.
        visits = visits.distinct()
    return lookup_join(visits, lookup, ["month", "domainname"]).selectExpr(
        *MATCH_COLUMNS
    )
