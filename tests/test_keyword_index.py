"""Long keyword lists give the results of short ones, and titles stay out of the marts' shuffle."""

import random

import pytest
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.functions import text
from peerlens.operators import cohort
from peerlens.plans import comparison, competitor


@pytest.mark.parametrize("ignore_case", [True, False])
def test_same_as_plain_search(spark, ignore_case):
    rng = random.Random(5)
    word = lambda most: "".join(rng.choice("aAbBé語低 %_😀'\"\\") for _ in range(rng.randint(1, most)))
    words, titles = [word(7) + "b" for _ in range(150)] + ["語", "%", ""], [word(12) for _ in range(600)] + ["", None]
    fold = str.lower if ignore_case else str
    expected = [None if t is None else any(fold(w) in fold(t) for w in words if w) for t in titles]
    df = spark.createDataFrame(list(enumerate(titles)), "id int, title string")
    got = df.select("id", text.contains_any("title", words, ignore_case).alias("found")).orderBy("id").collect()
    assert [r.found for r in got] == expected and {True, False} < set(expected)


def test_more_than_ten_thousand_rules(spark):
    rules = [(i, "attribute", "mainstream", f"style{i}") for i in range(5000)] + [(i, "skill", None, f"skill{i}x") for i in range(5000, 10_001)]
    table = spark.createDataFrame(rules, "rule_id bigint, role string, segment string, keyword string")
    titles = ["STYLE4999 and Skill10000x", "style4999 only", "skill5000x", "style12 skill77x", "a style12 skill6000X"]
    df = spark.createDataFrame([(t, "mainstream") for t in titles] + [(titles[0], "own_strategy")], "title string, strategy_segment string")
    kept = cohort.match_segment_rules(df, KeywordRules.from_table(table))
    assert sorted(r.title for r in kept.collect()) == [titles[0], titles[4]]
    with pytest.raises(ValueError, match="exceed"):
        KeywordRules.from_table(table, max_rules=10_000)


def _shuffled_columns(df) -> list[str]:
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    sections = [part for part in plan.split("\n\n") if ") Exchange" in part]
    return [line for part in sections for line in part.splitlines() if line.startswith("Input")]


def test_no_title_in_the_shuffles_of_the_marts(spark, small_folder):
    for job in (comparison.strategy_comparison, competitor.competitor_segment):
        moved = _shuffled_columns(job(spark, small_folder))
        assert moved and not any("title" in line for line in moved)
    # The video's title is part of this result, so it has to move.
    cohort_rows = competitor.competitor_cohort(spark, small_folder)
    assert cohort_rows.where(F.col("title").isNull()).count() == 0
