"""The dashboard feed of the hand-made history."""

from fixture_rows import catalogs, raw_frame
from folioflow.plans import reports
from folioflow.plans.curation import Curation


def test_feed_has_all_charts_in_drawing_order(spark):
    c = Curation(raw_frame(spark), catalogs(spark), on_error="drop")
    snapshot, (latest,) = c.newest_holdings()
    rows = sorted(tuple(r) for r in reports.dashboard_feed(c.holdings, snapshot, latest).collect())
    third, fourth = 100 / 3, 25.0
    assert [(c, s, k, p, round(v, 6)) for c, s, k, p, v in rows if c != "client_asset"] == [
        ("client_class", "5001", "Equity", 1, fourth), ("client_class", "5001", "Fixed", 2, 75.0),
        ("client_class", "5002", "Equity", 1, round(2 * third, 6)), ("client_class", "5002", "Fund", 2, round(third, 6)),
        ("monthly", "2023", "12", 1, 100.0), ("monthly", "2024", "1", 1, 200.0), ("monthly", "2024", "2", 2, 300.0),
        ("risk_class", "HIGH", "Equity", 1, 100.0),
        ("risk_class", "LOW", "Equity", 1, 20.0), ("risk_class", "LOW", "Fixed", 2, 60.0), ("risk_class", "LOW", "Fund", 3, 20.0),
        ("segment_class", "Private", "Equity", 1, round(2 * third, 6)), ("segment_class", "Private", "Fund", 2, round(third, 6)),
        ("segment_class", "Retail", "Equity", 1, fourth), ("segment_class", "Retail", "Fixed", 2, 75.0),
    ]
    assert [r[1:4] for r in rows if r[0] == "client_asset" and r[1] == "5001"] == [
        ("5001", "Blue Chip", 1), ("5001", "Bond Fund", 2), ("5001", "Term Deposit", 3)
    ]
