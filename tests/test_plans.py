"""Plan shapes that must hold at any scale, read from the formatted explain output."""

import contextlib
import io
import re

import pytest

from feedcraft.plans import onboarding, product_records, supplier_feeds


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def exchange_inputs(plan: str) -> list[str]:
    """The Input lines of every shuffle exchange in a formatted plan."""
    return re.findall(r"\(\d+\) (?:Exchange|ShuffleQueryStage)[^\n]*\nInput \[\d+\]: \[([^\]]*)\]", plan)


@pytest.fixture
def no_small_broadcasts(spark):
    """Tables are small in tests; with this limit the planner treats them as the large ones they stand for."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [onboarding.prepare_products, onboarding.new_products, onboarding.resolve_manufacturers, product_records.products_by_brand])
def test_cell_maps_of_large_feeds_never_cross_a_shuffle(spark, sf001, no_small_broadcasts, job):
    assert not [i for i in exchange_inputs(formatted(job(spark, sf001))) if re.search(r"\bfields#", i)]


def test_feed_rows_are_not_shuffled_by_feed(spark, sf001):
    """Rows (with their cell maps) may move by (file, line_no), never by feed, where one feed is large."""
    plan = formatted(supplier_feeds.normalize_feed_rows(spark, sf001))
    blocks = re.findall(r"\(\d+\) Exchange[^\n]*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(([^)]*)\)",
                        plan)
    row_moves = [keys for inputs, keys in blocks if re.search(r"\bfile#", inputs)]
    assert row_moves
    assert all(not keys.strip().startswith("feed#") for keys in row_moves)


def test_offers_are_not_derived_again_to_answer_them(spark, sf001):
    """The rows that ask for a similar name are kept; joining the answers to them reads no feed row."""
    assert "feed_row.parquet" not in formatted(supplier_feeds.suggest_matches(spark, sf001))


def test_names_are_cleaned_once_for_all_excluded_phrases(spark, sf001):
    plan = formatted(product_records.exclude_by_keywords(spark, sf001))
    conditions = [line for line in plan.splitlines() if line.startswith("Condition") and "lower(" in line]
    assert conditions
    assert all(line.count("regexp_replace(") <= 2 for line in conditions)  # a blank check and the name, not once for each phrase


def test_key_histories_are_shuffled_once_for_stock_changes(spark, sf001):
    plan = formatted(supplier_feeds.stock_changes(spark, sf001))
    assert len(re.findall(r"hashpartitioning\(feed#\w+, key#\w+, \d+\)", plan)) == 1
