import pytest

from carelens.plans import events
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (events.event_count, events.EVENT_COUNT_SQL),
    (events.event_sum, events.EVENT_SUM_SQL),
    (events.event_average, events.EVENT_AVERAGE_SQL),
    (events.event_median, events.EVENT_MEDIAN_SQL),
    (events.event_count_unique, events.EVENT_COUNT_UNIQUE_SQL),
    (events.event_select_unique, events.EVENT_SELECT_UNIQUE_SQL),
    (events.event_series, events.EVENT_SERIES_SQL),
    (events.purchase_flow_by_month, events.PURCHASE_FLOW_BY_MONTH_SQL),
    (events.stacked_series, events.STACKED_SERIES_SQL),
    (events.top_event_groups, events.TOP_EVENT_GROUPS_SQL),
    (events.funnel_by_user, events.FUNNEL_BY_USER_SQL),
    (events.events_within_radius, events.EVENTS_WITHIN_RADIUS_SQL),
    (events.events_in_timeframe, events.EVENTS_IN_TIMEFRAME_SQL),
    (events.events_recent_window, events.EVENTS_RECENT_WINDOW_SQL),
    (events.filter_event_properties, events.FILTER_EVENT_PROPERTIES_SQL),
    (events.extract_event_properties, events.EXTRACT_EVENT_PROPERTIES_SQL),
    (events.map_device_labels, events.MAP_DEVICE_LABELS_SQL),
    (events.device_error_rate, events.DEVICE_ERROR_RATE_SQL),
    (events.purchase_cost_by_state, events.PURCHASE_COST_BY_STATE_SQL),
    (events.late_arrival_audit, events.LATE_ARRIVAL_AUDIT_SQL),
    (events.sensor_hourly_means, events.SENSOR_HOURLY_MEANS_SQL),
    (events.late_data_effect, events.LATE_DATA_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_median_rank_rule(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    got = {r["collection"]: (r["median_value"], r["valued_events"])
           for r in events.event_median_approx(spark, root).collect()}
    values = duck(root).execute(f"""WITH {events.EVENTS_SQL}
        SELECT collection, list(value) FILTER (WHERE value IS NOT NULL) FROM ev GROUP BY collection""").fetchall()
    assert len(got) == len(values)
    for collection, vals in values:
        med, n = got[collection]
        assert n == len(vals)
        if not vals:
            assert med is None
            continue
        assert med in vals
        assert sum(v <= med for v in vals) >= 0.49 * n
        assert sum(v < med for v in vals) <= 0.51 * n


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_unique_users_within_five_percent(spark, sf001, odd, which):
    root = sf001 if which == "sf0.01" else odd
    got = {(r["collection"], r["month"]): r["users_approx"]
           for r in events.event_count_unique_approx(spark, root).collect()}
    exact = rows_of_duck(duck(root), events.EVENT_COUNT_UNIQUE_SQL)
    assert len(got) == len(exact)
    for collection, month, users in exact:
        assert abs(got[(collection, month)] - users) <= 0.05 * users
