"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement computes one job's result directly from the raw tables
``ad_log``, ``ir_df``, ``qoe_df`` and ``model_aliases``, the slow and obvious
way: for example the feature table materialises the full impression x
identity x session join before grouping, and forecasts recompute every
series from scratch.  The tests compare the Spark jobs with these
statements run by DuckDB.  Statements are composed from shared pieces so
that each one is self-contained.
"""

from __future__ import annotations

# Standard normal quantile at 0.9; the 0.1 quantile is its negative.
Z90 = 1.2815515655446004


def _utc_day(col: str) -> str:
    return f"strftime(timezone('UTC', {col}), '%Y-%m-%d')"


def _calendar_parts(d: str) -> str:
    return f"""CAST(year({d}) AS INTEGER) AS year,
       CAST(month({d}) AS INTEGER) AS month,
       CAST(day({d}) AS INTEGER) AS day,
       CAST(dayofweek({d}) + 1 AS INTEGER) AS dayofweek,
       CAST(weekofyear({d}) AS INTEGER) AS weekofyear"""


def _season(d: str) -> str:
    return f"""CASE WHEN month({d}) IN (12, 1, 2) THEN 'Winter'
            WHEN month({d}) IN (3, 4, 5) THEN 'Spring'
            WHEN month({d}) IN (6, 7, 8) THEN 'Summer'
            WHEN month({d}) IN (9, 10, 11) THEN 'Fall' END AS season"""


def _calendar(d: str) -> str:
    return f"{_calendar_parts(d)},\n       {_season(d)}"


def _features(sessions: str = "qoe_df") -> str:
    return f"""SELECT date, device_type, revenue, impressions, {_calendar("d")}
FROM (
    SELECT date, device_type, CAST(date AS DATE) AS d,
           sum(net_value) AS revenue,
           count(DISTINCT ad_impression_id) AS impressions
    FROM (
        SELECT {_utc_day('a."timestamp"')} AS date, q.device_type, a.net_value, a.ad_impression_id
        FROM ad_log a
        LEFT JOIN ir_df i ON a.user_id = i.user_id
        LEFT JOIN {sessions} q ON a.user_id = q.user_id
    )
    GROUP BY date, device_type
)"""


FORECAST_FEATURES_SQL = _features()

_FIRST_SESSION = """(
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id
            ORDER BY start_time, session_id, end_time NULLS FIRST, avg_bitrate NULLS FIRST,
                     buffering_count NULLS FIRST, total_watch_time NULLS FIRST,
                     device_type NULLS FIRST, connection_type NULLS FIRST) AS rn
        FROM qoe_df WHERE user_id IS NOT NULL
    ) WHERE rn = 1
)"""

FORECAST_FEATURES_SINGLE_SESSION_SQL = _features(_FIRST_SESSION)

TIME_FEATURES_SQL = f"""SELECT "timestamp", dateFormat, {_calendar("d")}
FROM (
    SELECT "timestamp", {_utc_day('"timestamp"')} AS dateFormat,
           CAST(timezone('UTC', "timestamp") AS DATE) AS d
    FROM (SELECT DISTINCT "timestamp" FROM ad_log)
)"""

_IDENTITY_COLS = "i.household_id, i.age, i.gender, i.location, i.subscription_type, i.registration_date"
_SESSION_COLS = (
    "q.session_id, q.start_time, q.end_time, q.avg_bitrate, q.buffering_count, "
    "q.total_watch_time, q.device_type, q.connection_type"
)

JOIN_IDENTITY_SQL = f"""SELECT a.*, {_IDENTITY_COLS}
FROM ad_log a LEFT JOIN ir_df i ON a.user_id = i.user_id"""

JOIN_SESSIONS_SQL = f"""SELECT a.*, {_IDENTITY_COLS}, {_SESSION_COLS}
FROM ad_log a
LEFT JOIN ir_df i ON a.user_id = i.user_id
LEFT JOIN qoe_df q ON a.user_id = q.user_id"""

REVENUE_BY_DEVICE_SQL = f"SELECT date, device_type, revenue FROM ({FORECAST_FEATURES_SQL})"
IMPRESSIONS_BY_DEVICE_SQL = f"SELECT date, device_type, impressions FROM ({FORECAST_FEATURES_SQL})"
DAILY_REVENUE_SQL = f"SELECT date, sum(revenue) AS revenue FROM ({FORECAST_FEATURES_SQL}) GROUP BY date"
DISTINCT_TIMESTAMPS_SQL = 'SELECT DISTINCT "timestamp" FROM ad_log'
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM ad_log"
DATE_KEY_SQL = f'SELECT ad_impression_id, "timestamp", {_utc_day(chr(34) + "timestamp" + chr(34))} AS date FROM ad_log'

CALENDAR_PARTS_SQL = f"""SELECT date, {_calendar_parts("d")}
FROM (
    SELECT DISTINCT {_utc_day('"timestamp"')} AS date,
           CAST(timezone('UTC', "timestamp") AS DATE) AS d
    FROM ad_log WHERE "timestamp" IS NOT NULL
)"""

SEASON_SQL = f"""SELECT date, {_season("d")}
FROM (
    SELECT DISTINCT {_utc_day('"timestamp"')} AS date,
           CAST(timezone('UTC', "timestamp") AS DATE) AS d
    FROM ad_log
)"""

WATCH_SECONDS_SQL = """SELECT session_id, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS watch_seconds
FROM qoe_df"""

PROJECT_COLUMNS_SQL = (
    'SELECT ad_impression_id, user_id, ad_id, net_value, "timestamp" AS event_time, ad_type FROM ad_log'
)

SCAN_TABLE_SQL = "SELECT * FROM ad_log"
SCAN_SOURCES_TYPED_SQL = SCAN_TABLE_SQL
OVERWRITE_TABLE_SQL = SCAN_TABLE_SQL

LIMIT_ROWS_SQL = f"""SELECT * FROM ({FORECAST_FEATURES_SQL})
ORDER BY date NULLS FIRST, device_type NULLS FIRST LIMIT 100"""

PACK_ROW_SQL = f"""SELECT struct_pack(date := date, device_type := device_type, revenue := revenue,
       impressions := impressions, year := year, month := month, day := day,
       dayofweek := dayofweek, weekofyear := weekofyear, season := season) AS "row"
FROM ({FORECAST_FEATURES_SQL})"""

_VALID = "coalesce(date > '2022-01-01', false)"
EXPECT_DROP_SQL = f"SELECT * FROM ({FORECAST_FEATURES_SQL}) WHERE {_VALID}"
EXPECT_TRACK_SQL = f"""SELECT 'valid_date' AS rule,
       count_if({_VALID}) AS passed, count_if(NOT {_VALID}) AS failed
FROM ({FORECAST_FEATURES_SQL})"""
QUARANTINE_INVALID_FEATURES_SQL = f"""SELECT *, 'valid_date' AS failed_rule
FROM ({FORECAST_FEATURES_SQL}) WHERE NOT {_VALID}"""
REFRESH_FEATURE_TABLES_SQL = FORECAST_FEATURES_SQL
STREAM_FORECAST_FEATURES_SQL = FORECAST_FEATURES_SQL
RESUME_FEATURE_REFRESH_SQL = f"""SELECT 'time_features' AS table_name, count(DISTINCT "timestamp") + max(CASE WHEN "timestamp" IS NULL THEN 1 ELSE 0 END) AS row_count FROM ad_log
UNION ALL
SELECT 'forecast_features', count(*) FROM ({FORECAST_FEATURES_SQL})"""

SOURCE_QUALITY_REPORT_SQL = """SELECT rule, passed, total - passed AS failed FROM (
    SELECT 'logged_in_user' AS rule, 1 AS o,
           count_if(coalesce(user_id IS NOT NULL AND user_id <> '00000000-0000-0000-0000-000000000000', false)) AS passed,
           count(*) AS total FROM ad_log
    UNION ALL SELECT 'timestamp_in_span', 2,
           count_if(coalesce("timestamp" >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00', false)),
           count(*) FROM ad_log
    UNION ALL SELECT 'positive_value', 3, count_if(coalesce(net_value > 0, false)), count(*) FROM ad_log
    UNION ALL SELECT 'completion_in_range', 4,
           count_if(coalesce(completion_rate IS NULL OR completion_rate BETWEEN 0 AND 1, false)), count(*) FROM ad_log
    UNION ALL SELECT 'known_ad_type', 5,
           count_if(coalesce(ad_type IN ('pre-roll', 'mid-roll', 'post-roll', 'banner'), false)), count(*) FROM ad_log
)"""

REVENUE_BY_AD_TYPE_SQL = f"""SELECT {_utc_day('"timestamp"')} AS date, ad_type,
       sum(net_value) AS revenue, count(DISTINCT ad_impression_id) AS impressions
FROM ad_log GROUP BY ALL"""

RESOLVE_MODEL_ALIAS_SQL = """SELECT model_name, alias, version, set_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, alias ORDER BY set_at DESC, version DESC NULLS LAST) AS rn
    FROM model_aliases
) WHERE rn = 1 AND version IS NOT NULL"""

STREAM_DAILY_REVENUE_SQL = """SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       sum(net_value) AS revenue, count(*) AS records
FROM ad_log GROUP BY 1"""


# ---------------------------------------------------------------- series


def _series(freq: str, keyed: bool = True, start: str = "2023-01-01", end: str = "2025-01-01") -> str:
    """Regular revenue series inside [start, end); key device_type or none."""
    inside = f"CAST(date AS DATE) >= DATE '{start}' AND CAST(date AS DATE) < DATE '{end}'"
    key = "device_type, " if keyed else ""
    on = "g.device_type IS NOT DISTINCT FROM s.device_type AND " if keyed else ""
    group = "GROUP BY device_type" if keyed else ""
    if freq == "month":
        period = "last_day(CAST(date AS DATE))"
        grid = "unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH))"
        to_period = "last_day(CAST(g AS DATE))"
    else:
        period = "CAST(date AS DATE)"
        grid = "unnest(generate_series(f, l, INTERVAL 1 DAY))"
        to_period = "CAST(g AS DATE)"
    return f"""SELECT {"g.device_type, " if keyed else ""}g.date, coalesce(s.v, 0.0) AS value
FROM (
    SELECT {key}{to_period} AS date FROM (
        SELECT {key}{grid} AS g FROM (
            SELECT {key}min(p) AS f, max(p) AS l FROM (
                SELECT {key}{period} AS p FROM ({FORECAST_FEATURES_SQL})
                WHERE {inside}
            ) {group}
        )
    )
) g
LEFT JOIN (
    SELECT {key}{period} AS p, sum(coalesce(revenue, 0.0)) AS v
    FROM ({FORECAST_FEATURES_SQL})
    WHERE {inside}
    GROUP BY ALL
) s ON {on}g.date = s.p"""


REVENUE_SERIES_SQL = _series("month")

SERIES_LAST_DATE_SQL = f"""SELECT device_type, min(date) AS first_date, max(date) AS last_date, count(*) AS n
FROM ({REVENUE_SERIES_SQL}) GROUP BY device_type"""

FUTURE_DATES_SQL = f"""SELECT device_type, CAST(h AS INTEGER) AS step,
       last_day(CAST(last_date + to_months(h) AS DATE)) AS date
FROM ({SERIES_LAST_DATE_SQL}), (SELECT unnest(range(1, 13)) AS h)"""

SERIES_TAIL_SQL = f"""SELECT device_type, date, value, CAST(pos AS INTEGER) AS pos FROM (
    SELECT *, row_number() OVER (PARTITION BY device_type ORDER BY date DESC) AS pos
    FROM ({REVENUE_SERIES_SQL})
) WHERE pos <= 12"""

SERIES_CONTEXT_SQL = f"""SELECT device_type, min(date) AS first_date, max(date) AS last_date,
       list(value ORDER BY date) AS context
FROM ({_series("day")}) GROUP BY device_type"""


# ---------------------------------------------------------------- forecasts


def _forecast(series_sql: str, model: str, freq: str = "month", horizon: int = 12, keyed: bool = True,
              levels: str = f"(0.1::DOUBLE, -{Z90}), (0.5::DOUBLE, 0.0), (0.9::DOUBLE, {Z90})") -> str:
    """``device_type, step, date, quantile, prediction`` of ``model`` fitted to each series."""
    m = 12 if freq == "month" else 7
    k = "device_type" if keyed else "0"
    kk = "device_type, " if keyed else ""
    same = "i.k IS NOT DISTINCT FROM f.k"
    step_date = (
        "last_day(CAST(f.last_date + to_months(h) AS DATE))" if freq == "month"
        else "CAST(f.last_date + to_days(CAST(h AS INTEGER)) AS DATE)"
    )
    medians = {
        "naive": "f.y_last",
        "drift": "CASE WHEN f.n >= 3 THEN f.y_last + h * f.c ELSE f.y_last END",
        "trend": "CASE WHEN f.n >= 3 THEN f.a + f.b * (f.n + h) ELSE f.y_last END",
        "seasonal_naive": f"CASE WHEN f.n >= {m + 1} THEN s.value ELSE f.y_last END",
    }
    naive_s = "CASE WHEN f.n >= 2 THEN sqrt(f.sse_naive / (f.n - 1)) ELSE 0.0 END * sqrt(h)"
    spreads = {
        "naive": naive_s,
        "drift": f"CASE WHEN f.n >= 3 THEN sqrt(f.sse_drift / (f.n - 2)) * sqrt(h * (1 + h / (f.n - 1))) ELSE {naive_s} END",
        "trend": f"CASE WHEN f.n >= 3 THEN sqrt(f.sse_trend / (f.n - 2)) * sqrt(1 + 1.0 / f.n + power(f.n + h - f.tm, 2) / f.sxx) ELSE {naive_s} END",
        "seasonal_naive": f"CASE WHEN f.n >= {m + 1} THEN sqrt(f.sse_season / (f.n - {m})) * sqrt(floor((h - 1) / {m}) + 1) ELSE {naive_s} END",
    }
    season_join = (
        f"LEFT JOIN idx s ON s.k IS NOT DISTINCT FROM f.k AND s.t = f.n + h - {m} * (floor((h - 1) / {m}) + 1)"
        if model == "seasonal_naive" else ""
    )
    return f"""WITH series AS ({series_sql}),
idx AS (
    SELECT {k} AS k, {kk}date, value,
           row_number() OVER w AS t,
           count(*) OVER (PARTITION BY {k}) AS n,
           value - lag(value, 1) OVER w AS d1,
           value - lag(value, {m}) OVER w AS dm
    FROM series WINDOW w AS (PARTITION BY {k} ORDER BY date)
),
base AS (
    SELECT k, {"any_value(device_type) AS device_type, " if keyed else ""}max(n) AS n, max(date) AS last_date,
           arg_max(value, t) AS y_last, arg_min(value, t) AS y_first,
           regr_slope(value, t) AS b, regr_intercept(value, t) AS a, avg(t) AS tm,
           sum(d1 * d1) AS sse_naive, sum(dm * dm) AS sse_season
    FROM idx GROUP BY k
),
f AS (
    SELECT f.*, (f.y_last - f.y_first) / nullif(f.n - 1, 0) AS c,
           sum(power(i.value - (f.a + f.b * i.t), 2)) OVER (PARTITION BY f.k) AS sse_trend,
           sum(power(i.t - f.tm, 2)) OVER (PARTITION BY f.k) AS sxx,
           sum(power(i.d1 - (f.y_last - f.y_first) / nullif(f.n - 1, 0), 2)) OVER (PARTITION BY f.k) AS sse_drift,
           row_number() OVER (PARTITION BY f.k) AS one
    FROM base f JOIN idx i ON {same}
)
SELECT {"f.device_type, " if keyed else ""}CAST(h AS INTEGER) AS step, {step_date} AS date, lv.q AS quantile,
       ({medians[model]}) + lv.z * ({spreads[model]}) AS prediction
FROM (SELECT * FROM f WHERE one = 1) f
CROSS JOIN (SELECT unnest(range(1, {horizon + 1})) AS h)
CROSS JOIN (SELECT * FROM (VALUES {levels}) v(q, z)) lv
{season_join}"""


FORECAST_TREND_SQL = _forecast(REVENUE_SERIES_SQL, "trend")
FORECAST_NAIVE_SQL = _forecast(REVENUE_SERIES_SQL, "naive")
FORECAST_DRIFT_SQL = _forecast(REVENUE_SERIES_SQL, "drift")
FORECAST_SEASONAL_NAIVE_SQL = _forecast(REVENUE_SERIES_SQL, "seasonal_naive")
FORECAST_DAILY_BY_DEVICE_SQL = _forecast(_series("day"), "trend", "day")
FORECAST_WITH_MODEL_SQL = FORECAST_DRIFT_SQL
FORECAST_CHAMPION_SQL = f"""SELECT * FROM ({FORECAST_TREND_SQL})
WHERE EXISTS (
    SELECT 1 FROM ({RESOLVE_MODEL_ALIAS_SQL})
    WHERE model_name = 'revenue_forecast' AND alias = 'champion'
)"""

FORECAST_MEDIAN_SQL = f"""SELECT device_type, date, prediction AS revenue_predictions
FROM ({FORECAST_TREND_SQL}) WHERE quantile = 0.5"""

FORECAST_MATRIX_SQL = f"""SELECT device_type,
       CAST(CASE quantile WHEN 0.1 THEN 1 WHEN 0.5 THEN 2 WHEN 0.9 THEN 3 END AS INTEGER) AS quantile_index,
       quantile,
       {", ".join(f"max(CASE WHEN step = {h} THEN prediction END) AS step_{h}" for h in range(1, 13))}
FROM ({FORECAST_TREND_SQL}) GROUP BY device_type, quantile"""

TRAIN_REVENUE_FORECAST_SQL = f"""SELECT date, prediction AS revenue_predictions
FROM ({_forecast(_series("month", keyed=False), "trend", keyed=False)}) WHERE quantile = 0.5"""
RUN_PROJECT_SQL = f"""SELECT date, prediction AS revenue_predictions
FROM ({_forecast(_series("month", False, "2023-04-01", "2024-12-01"), "trend", keyed=False)}) WHERE quantile = 0.5"""


# ---------------------------------------------------------------- backtests


def _backtest(model: str) -> str:
    """Held-out pairs: fit on all but the last 12 values, pair step h with y(T-12+h)."""
    indexed = f"""SELECT device_type, date, value,
           row_number() OVER (PARTITION BY device_type ORDER BY date) AS t,
           count(*) OVER (PARTITION BY device_type) AS n
    FROM ({REVENUE_SERIES_SQL})"""
    train = f"SELECT device_type, date, value FROM ({indexed}) WHERE t <= n - 12"
    median = _forecast(train, model, levels="(0.5::DOUBLE, 0.0)")
    return f"""SELECT a.device_type, CAST(a.t - (a.n - 12) AS INTEGER) AS step, a.date,
       a.value AS actual, p.prediction AS predicted
FROM ({indexed}) a
JOIN ({median}) p ON a.device_type IS NOT DISTINCT FROM p.device_type AND p.step = a.t - (a.n - 12)
WHERE a.t > a.n - 12"""


BACKTEST_SQL = _backtest("trend")

_METRICS = f"""SELECT device_type,
       avg(abs(actual - predicted)) AS mae,
       avg(power(actual - predicted, 2)) AS mse,
       sqrt(avg(power(actual - predicted, 2))) AS rmse,
       100 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) AS mape,
       200 * avg(CASE WHEN abs(actual) + abs(predicted) > 0
                      THEN abs(actual - predicted) / (abs(actual) + abs(predicted)) END) AS smape,
       count(*) AS n,
       count(CASE WHEN actual <> 0 THEN 1 END) AS mape_n,
       count(CASE WHEN abs(actual) + abs(predicted) > 0 THEN 1 END) AS smape_n
FROM ({BACKTEST_SQL}) GROUP BY device_type"""

BACKTEST_METRICS_SQL = f"SELECT device_type, mae, mse, rmse, mape, n, mape_n FROM ({_METRICS})"
METRIC_MAE_SQL = f"SELECT device_type, mae, n FROM ({_METRICS})"
METRIC_MSE_SQL = f"SELECT device_type, mse, n FROM ({_METRICS})"
METRIC_RMSE_SQL = f"SELECT device_type, rmse, n FROM ({_METRICS})"
METRIC_MAPE_SQL = f"SELECT device_type, mape, mape_n AS n FROM ({_METRICS})"
METRIC_SMAPE_SQL = f"SELECT device_type, smape, smape_n AS n FROM ({_METRICS})"

METRICS_LOG_SQL = f"""SELECT 'manual' AS run_id, 'trend' AS model, device_type, metric, value FROM (
    SELECT device_type, 'MAE' AS metric, mae AS value FROM ({_METRICS})
    UNION ALL SELECT device_type, 'MSE', mse FROM ({_METRICS})
    UNION ALL SELECT device_type, 'RMSE', rmse FROM ({_METRICS})
    UNION ALL SELECT device_type, 'MAPE', mape FROM ({_METRICS})
)"""


def _smape_of(model: str) -> str:
    return f"""SELECT device_type, '{model}' AS model,
       200 * avg(CASE WHEN abs(actual) + abs(predicted) > 0
                      THEN abs(actual - predicted) / (abs(actual) + abs(predicted)) END) AS smape
FROM ({_backtest(model)}) GROUP BY device_type"""


MODEL_LEADERBOARD_SQL = f"""SELECT e.device_type, e.model, s.smape,
       CAST(row_number() OVER (PARTITION BY e.device_type ORDER BY round(s.smape, 9) ASC NULLS LAST, e.model) AS INTEGER) AS rank
FROM (
    SELECT DISTINCT device_type, model FROM ({REVENUE_SERIES_SQL}),
        (VALUES ('naive'), ('seasonal_naive'), ('drift'), ('trend')) m(model)
) e
LEFT JOIN (
    {" UNION ALL ".join(_smape_of(m) for m in ("naive", "seasonal_naive", "drift", "trend"))}
) s ON e.device_type IS NOT DISTINCT FROM s.device_type AND e.model = s.model"""


ROLLING_ORIGIN_BACKTEST_SQL = f"""WITH idx AS (
    SELECT device_type, date, value,
           row_number() OVER (PARTITION BY device_type ORDER BY date) AS t,
           count(*) OVER (PARTITION BY device_type) AS n
    FROM ({REVENUE_SERIES_SQL})
),
origins AS (
    SELECT DISTINCT device_type, n - 6 - j AS o FROM idx, range(0, 6) r(j) WHERE n - 6 - j >= 3
),
fit AS (
    SELECT o.device_type, o.o,
           regr_slope(i.value, i.t) AS b, regr_intercept(i.value, i.t) AS a,
           max(i.date) AS origin_date
    FROM origins o JOIN idx i ON i.device_type IS NOT DISTINCT FROM o.device_type AND i.t <= o.o
    GROUP BY o.device_type, o.o
),
pairs AS (
    SELECT f.device_type, f.origin_date, i.value AS actual, f.a + f.b * i.t AS predicted
    FROM fit f JOIN idx i ON i.device_type IS NOT DISTINCT FROM f.device_type AND i.t > f.o AND i.t <= f.o + 6
)
SELECT device_type, origin_date,
       avg(abs(actual - predicted)) AS mae,
       200 * avg(CASE WHEN abs(actual) + abs(predicted) > 0
                      THEN abs(actual - predicted) / (abs(actual) + abs(predicted)) END) AS smape
FROM pairs GROUP BY device_type, origin_date"""


# ---------------------------------------------------------------- scoring


_DAILY_LINES = f"""SELECT device_type, min(first_date) AS first_date, b, avg(value) - b * avg(t) AS a FROM (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY device_type) > 1
                   THEN regr_slope(value, t) OVER (PARTITION BY device_type) ELSE 0.0 END AS b FROM (
        SELECT device_type, value, min(date) OVER (PARTITION BY device_type) AS first_date,
               CAST(date_diff('day', min(date) OVER (PARTITION BY device_type), date) + 1 AS DOUBLE) AS t
        FROM ({_series("day")})
    )
) GROUP BY device_type, b"""

BATCH_SCORE_FEATURES_SQL = f"""SELECT f.*,
       l.a + l.b * (date_diff('day', l.first_date, CAST(f.date AS DATE)) + 1) AS predictions
FROM ({FORECAST_FEATURES_SQL}) f
LEFT JOIN ({_DAILY_LINES}) l ON f.device_type IS NOT DISTINCT FROM l.device_type"""

SQL_SCORE_FEATURES_SQL = f"""SELECT date, device_type, CAST(predictions AS FLOAT) AS predicted_revenue
FROM ({BATCH_SCORE_FEATURES_SQL})"""


SCORE_WITH_MODEL_SQL = f"""SELECT *, 20 * impressions * CASE WHEN dayofweek IN (1, 7) THEN 1.2 ELSE 1.0 END AS predictions
FROM ({FORECAST_FEATURES_SQL})"""


# ---------------------------------------------------------------- vetted impressions


CLEAN_IMPRESSIONS_SQL = """SELECT * FROM ad_log
WHERE "timestamp" >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY ad_impression_id
    ORDER BY "timestamp", user_id NULLS LAST, ad_id NULLS LAST, net_value NULLS LAST,
             duration NULLS LAST, ad_type NULLS LAST, completion_rate NULLS LAST) = 1"""

ATTRIBUTE_IMPRESSIONS_SQL = f"""SELECT a.ad_impression_id, a.user_id, a."timestamp", a.net_value,
       q.session_id, q.device_type, a."timestamp" <= q.end_time AS during_session
FROM ({CLEAN_IMPRESSIONS_SQL}) a
LEFT JOIN qoe_df q ON a.user_id = q.user_id AND q.start_time <= a."timestamp"
QUALIFY row_number() OVER (
    PARTITION BY a.ad_impression_id
    ORDER BY q.start_time DESC NULLS LAST, q.end_time DESC NULLS LAST, q.session_id, q.device_type NULLS LAST) = 1"""

REVENUE_BY_PLAN_SQL = f"""SELECT last_day(day) AS date, subscription_type, sum(net_value) AS revenue, count(*) AS impressions,
       count(DISTINCT user_id) AS viewers, count(DISTINCT household_id) AS households
FROM (
    SELECT a.ad_impression_id, a.user_id, a.net_value, a.day, i.subscription_type, i.household_id
    FROM (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM ({CLEAN_IMPRESSIONS_SQL})) a
    LEFT JOIN ir_df i ON a.user_id = i.user_id AND coalesce(i.registration_date, DATE '0001-01-01') <= a.day
    QUALIFY row_number() OVER (
        PARTITION BY a.ad_impression_id
        ORDER BY i.registration_date DESC NULLS LAST, i.household_id, i.subscription_type) = 1
)
GROUP BY ALL"""

LINK_HOUSEHOLDS_SQL = """WITH RECURSIVE links AS (
    SELECT DISTINCT a.household_id AS h, b.household_id AS other FROM ir_df a JOIN ir_df b USING (user_id)
), reached AS (
    SELECT h, other FROM links UNION SELECT r.h, l.other FROM reached r JOIN links l ON r.other = l.h
), homes AS (SELECT h, min(other) AS home_id FROM reached GROUP BY h),
members AS (SELECT i.user_id, i.household_id, home_id FROM ir_df i JOIN homes ON h = i.household_id)
SELECT DISTINCT user_id, home_id, viewers, households FROM members JOIN (
    SELECT home_id, count(DISTINCT user_id) AS viewers, count(DISTINCT household_id) AS households FROM members GROUP BY home_id
) USING (home_id)"""

AD_FREQUENCY_SQL = f"""SELECT ad_id, exposures, count(home_id) AS homes, sum(n) AS impressions, sum(revenue) AS revenue FROM (
    SELECT ad_id, home_id, count(*) AS n, CASE WHEN home_id IS NOT NULL THEN count(*) END AS exposures, sum(net_value) AS revenue
    FROM ({CLEAN_IMPRESSIONS_SQL}) LEFT JOIN ({LINK_HOUSEHOLDS_SQL}) USING (user_id) GROUP BY ad_id, home_id
) GROUP BY ad_id, exposures"""

# Every prefix of a series is fitted anew by least squares.
FORECAST_CALIBRATION_SQL = f"""WITH idx AS (
    SELECT device_type, value, row_number() OVER (PARTITION BY device_type ORDER BY date) AS t,
           count(*) OVER (PARTITION BY device_type) AS periods
    FROM ({_series("day")})
), lines AS (
    SELECT o.device_type, o.t AS o, regr_slope(i.value, i.t) AS b, avg(i.value) - regr_slope(i.value, i.t) * avg(i.t) AS a,
           avg(i.t) AS middle, regr_sxx(i.value, i.t) AS sxx
    FROM idx o JOIN idx i ON i.device_type IS NOT DISTINCT FROM o.device_type AND i.t <= o.t
    WHERE o.t >= 3 AND o.t <= o.periods - 12 GROUP BY ALL
), fitted AS (
    SELECT l.*, sqrt(sum(power(i.value - l.a - l.b * i.t, 2)) / max(l.o - 2)) AS sigma
    FROM lines l JOIN idx i ON i.device_type IS NOT DISTINCT FROM l.device_type AND i.t <= l.o GROUP BY ALL
), pairs AS (
    SELECT f.device_type, CAST(i.t - f.o AS INTEGER) AS step, q, i.value AS actual,
           f.a + f.b * i.t + z * f.sigma * sqrt(1 + 1.0 / f.o + power(i.t - f.middle, 2) / f.sxx) AS predicted
    FROM fitted f JOIN idx i ON i.device_type IS NOT DISTINCT FROM f.device_type AND i.t > f.o AND i.t <= f.o + 12
    CROSS JOIN (VALUES (0.1::DOUBLE, -{Z90}), (0.5::DOUBLE, 0.0), (0.9::DOUBLE, {Z90})) levels(q, z)
)
SELECT device_type, step, q AS quantile, count(*) AS origins, avg(CASE WHEN actual <= predicted + 0.001 THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(greatest(q * (actual - predicted), (q - 1) * (actual - predicted))) AS pinball_loss
FROM pairs GROUP BY ALL"""


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job whose result SQL can state."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and name.isupper() and isinstance(text, str)
    }
