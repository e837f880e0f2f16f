"""Tests that base phrase detection matches reference SQL, and rule prefiltering and suppression match brute force."""

import random
import re

import duckdb

from shoptrail.llm.license_rules import RULES
from shoptrail.llm.licenses import (
    BASE_PHRASE_POSITIONS_SQL,
    find_licenses,
    summarise_licenses,
)
from tests.comparing import collect_sorted_rows, sort_rows
from tests.llm.texts import create_documents_df, generate_text

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License")': "apache-2.0",
    "the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public Licence": "agpl",
    "GPLv3 or later": "gpl-3.0-or-later",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": "gpl-2.0-or-later",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "BSD 3-Clause; MPL 2.0": "bsd-3-clause,mpl-2.0",
    "Tous droits réservés.": "all-rights-reserved",
    "This map is not in the public domain.": "",
    "Ich komme mit dir. Licensed drivers only, cc by Friday": "",
}


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *LICENSE_STATEMENTS,
        "MIT",
        "license",
        "LICENSE_",
        "general\npublic",
        "apache",
    ]
    fragments += ["émit", "mıt", "MİT", " ", "\t"]
    rows = [
        (doc_id, rng.choice(" -\x00").join(rng.choices(fragments, k=doc_id % 9)))
        for doc_id in range(90)
    ]
    long_texts = [
        (103, "MIT license " * 3_000),
        (104, generate_text(0, 20_000) + " Apache_License"),
    ]
    return [
        *rows,
        (100, None),
        (101, "..."),
        (None, "mit license"),
        (5, "another text"),
        *long_texts,
    ]


def test_base_phrases_match_sql_without_python_udfs(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    summary_df = summarise_licenses(docs_df.union(docs_df.where("doc_id = 103")))
    with duckdb.connect() as connection:
        expected = connection.register(
            "documents", docs_df.select("doc_id", "text").toArrow()
        ).sql(BASE_PHRASE_POSITIONS_SQL)
        actual = summary_df.collect()
        assert sort_rows([row[:6] for row in actual]) == sort_rows(expected.fetchall())
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
    assert not re.search(
        "Python|Pandas|InArrow|RDD",
        summary_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_detections_match_brute_force(spark):
    rows, expected = make_edge_case_rows()[:-2], []
    patterns = [
        re.compile(f" (?:{rule.pattern})(?= )", re.ASCII | re.IGNORECASE)
        for rule in RULES
    ]
    for doc_id, text in rows:
        normalized_text = " ".join(
            ["", *re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or ""), ""]
        )
        matches = [
            (
                normalized_text.count(" ", 0, match.start()),
                normalized_text.count(" ", 0, match.end()),
                rule_index,
            )
            for rule_index, pattern in enumerate(patterns)
            for match in pattern.finditer(normalized_text)
        ]
        for start, end, rule_index in matches:
            rule = RULES[rule_index]
            is_suppressed = any(
                (
                    other_start < end and other_end > start
                    if RULES[other_index].priority > rule.priority
                    else RULES[other_index].priority == rule.priority
                    and other_end >= end
                    and (other_start, -other_end, other_index)
                    < (start, -end, rule_index)
                )
                for other_start, other_end, other_index in matches
            )
            expected += (
                [(doc_id, rule.label, start, end, rule.confidence)]
                if rule.label and not is_suppressed
                else []
            )
    assert collect_sorted_rows(
        find_licenses(create_documents_df(spark, rows))
    ) == sort_rows(expected)


def test_resolves_to_most_specific_license(spark):
    summary_df = summarise_licenses(
        create_documents_df(spark, list(enumerate(LICENSE_STATEMENTS)))
    )
    assert collect_sorted_rows(summary_df.select("doc_id", "resolved_labels")) == list(
        enumerate(LICENSE_STATEMENTS.values())
    )


def test_empty_input_returns_empty_summary(spark):
    assert summarise_licenses(create_documents_df(spark, [])).collect() == []
