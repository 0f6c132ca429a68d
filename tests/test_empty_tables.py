"""Jobs and models on a service that has no records yet."""

import pytest

from marquee.jobs import incremental, rolling
from marquee.models import recommend, response, scoring, segments
from marquee.plans import shows
from marquee.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query, first, last", [
    (incremental.incremental_visit_load, "visit_id", "loaded_at"),
    (incremental.fold_session_batches, "visit_month", "files_after"),
    (scoring.buyer_churn_prediction, "uid", "churn_probability"),
    (scoring.purchase_propensity_scoring, "visit_id", "p_convert"),
    (scoring.crawler_score_model, "uid", "crawler_score"),
    (segments.visitor_segments, "uid", "spend_rub"),
    (recommend.show_recommendations, "uid", "score"),
    (response.ad_response_model, "source_id", "level_error"),
    (rolling.rolling_audience, "first_day", "visitors"),
    (shows.changed_show_notices, "purchase_id", "new_venue_id"),
])
def test_no_rows(spark, empty_root, query, first, last):
    got = query(spark, empty_root)
    assert (got.columns[0], got.columns[-1]) == (first, last)
    assert got.count() == 0
