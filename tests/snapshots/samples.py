from datetime import datetime

from tests.support import make_df


def make_two_pack_history(spark):
    """Build a two-pack history where fact 100 is modified, 101 unchanged, 102 deleted and 103 new."""
    return make_df(
        spark,
        "fact_history",
        [
            (1, 100, "A", 10, datetime(2024, 1, 1)),
            (1, 101, "B", 20, datetime(2024, 1, 1)),
            (1, 102, "C", 30, datetime(2024, 1, 1)),
            (2, 100, "A", 99, datetime(2024, 1, 2)),
            (2, 101, "B", 20, datetime(2024, 1, 1)),
            (2, 103, "D", 40, datetime(2024, 1, 3)),
        ],
    )


def make_text_history(spark, packs: dict[int, dict[int, str | None]]):
    """Build a fact history from ``{pack_id: {fact_id: text}}`` with null numeric and date columns."""
    rows = [
        (pack_id, fact_id, text, None, None)
        for pack_id, facts in packs.items()
        for fact_id, text in facts.items()
    ]
    return make_df(spark, "fact_history", rows)
