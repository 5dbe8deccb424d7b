from haulsight.llm.sieve import BitmapFilter


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch
):
    keys_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    members_df = keys_df.where("key IS NULL OR key % 20 = 0")
    bitmap_filter = BitmapFilter(members_df, "key")
    assert members_df.subtract(bitmap_filter.passed(keys_df)).isEmpty()
    assert (
        20_000 - bitmap_filter.stopped(keys_df).count()
        == bitmap_filter.passed(keys_df).count()
        < 1010
    )
    monkeypatch.setattr("haulsight.llm.sieve._CELLS", 1)
    assert BitmapFilter(members_df, "key").passed(keys_df).count() == 20_000
