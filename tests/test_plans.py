"""Physical plans: no Python evaluation in batch jobs; filters reach scans."""

import pytest

from tidemark.plans import  events, quotes, text


def test_topic_filter_reaches_the_scan(spark, tables_dir):
    plan = quotes.quote_mirror(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,pg.public.fund_quote)" in plan


def test_top_words_use_a_group_limit(spark, tables_dir):
    plan = text.word_window_top_k(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
