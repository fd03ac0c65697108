"""The analysis table handed over as CSV equals itself."""

from edgecast.plans import market


def test_import_equals_the_analysis_table(spark, small_dir, tmp_path):
    loaded = market.game_table_import(spark, small_dir, str(tmp_path / "games"))
    analysis = market.MarketAnalysis(spark, small_dir).analysis
    assert loaded.dtypes == analysis.dtypes
    rows = [sorted(map(tuple, table.collect()), key=lambda row: row[1]) for table in (loaded, analysis)]
    assert rows[0] == rows[1] and rows[0]
