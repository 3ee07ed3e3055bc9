r"""DuckDB SQL stating the expected result of every job whose output is fully
determined by the stored tables. Views carry the table names.

The SQL is written independently of the Spark plans (as-of joins, windows and
JSON handling use DuckDB's own constructs) so that a test comparing the two
checks the Spark jobs against a second reading of the same rules.
"""

from __future__ import annotations

_STRIP_EDT = r"regexp_replace(extraction_date_time, '^\s+|\s+$', '', 'g')"
_STRIP_PRICE = r"regexp_replace(price, '^\s+|\s+$', '', 'g')"
_PRICE = ("CASE WHEN regexp_full_match(" + _STRIP_PRICE + r", '[+-]?[0-9]+(\.[0-9]+)?') "
          "THEN CAST(" + _STRIP_PRICE + " AS DOUBLE) END")
_DURATION = "(TRY_CAST(substr(arrival_time, 1, 2) AS INTEGER) - TRY_CAST(substr(departure_time, 1, 2) AS INTEGER))"

# Offers typed: trimmed capture text, price, duration, dates and the fare-rule verdict.
_TYPED = (
    "typed0 AS (SELECT origin, destination, flight_date AS fd_text, " + _STRIP_EDT + " AS edt, "
    "extraction_date_time AS edt_raw, "
    "price AS price_text, " + _PRICE + " AS price_d, flight_number, airline, departure_time, arrival_time, "
    "origin_airport, destination_airport, " + _DURATION + " AS duration, "
    "TRY_STRPTIME(flight_date, '%Y-%m-%d')::DATE AS fd, "
    "TRY_STRPTIME(substr(" + _STRIP_EDT + ", 1, 10), '%Y-%m-%d')::DATE AS ed FROM {source}), "
    "typed AS (SELECT *, (airline IS DISTINCT FROM 'Renfe') AND NOT coalesce(contains(arrival_time, '+'), false) "
    "AND coalesce(duration < 4, false) AS elig FROM typed0)"
)


def _typed(source: str = "fare_offers") -> str:
    return _TYPED.replace("{source}", source)


# Labelled training rows (cutoff 2026-05-20) over the typed offers.
_TRAIN = (
    "train AS (SELECT * FROM typed WHERE price_d IS NOT NULL AND fd IS NOT NULL AND ed IS NOT NULL "
    "AND elig AND fd < DATE '2026-05-20'), "
    "mins AS (SELECT origin, destination, fd, min(price_d) AS min_price FROM train GROUP BY origin, destination, fd), "
    "labelled AS (SELECT t.origin, t.destination, t.edt AS extraction_date_time, t.price_d AS price, "
    "t.flight_number, t.airline, t.departure_time, t.arrival_time, t.origin_airport, t.destination_airport, "
    "t.fd AS flight_date, t.ed AS extraction_date, CAST(date_diff('day', t.ed, t.fd) AS INTEGER) AS lag, "
    "t.duration, m.min_price FROM train t JOIN mins m ON t.origin = m.origin AND t.destination = m.destination "
    "AND t.fd = m.fd)"
)

_TRAINING_SELECT = ("SELECT origin, destination, extraction_date_time, price, flight_number, airline, departure_time, "
                    "arrival_time, origin_airport, destination_airport, flight_date, extraction_date, lag, duration, "
                    "min_price FROM labelled")

# Snapshots: offers of one search, with the cheapest eligible fare.
_SNAPS = (
    "snaps AS (SELECT origin, destination, TRY_STRPTIME(fd_text, '%Y-%m-%d')::DATE AS flight_date, "
    "edt AS extraction_date_time, count(*) AS offers, min(CASE WHEN elig THEN price_d END) AS cheapest_fare, "
    "TRY_STRPTIME(edt, '%Y-%m-%d,%H:%M:%S') AS snapshot_time FROM typed GROUP BY origin, destination, fd_text, edt)"
)

# Current model per route: newest trained_at, repeated rows counted once.
_CURRENT = (
    "current_models AS (SELECT DISTINCT ON (origin, destination) origin, destination, b_price, b_lag, n, trained_at "
    "FROM route_models ORDER BY origin, destination, trained_at DESC)"
)

# Least-squares fit per route from the labelled rows.
_FIT = (
    "sums AS (SELECT origin, destination, count(*) AS n, sum(price*price) AS spp, sum(price*lag) AS spl, "
    "sum(CAST(lag AS DOUBLE)*lag) AS sll, sum(price*min_price) AS spy, sum(lag*min_price) AS sly FROM labelled "
    "GROUP BY origin, destination), "
    "fit AS (SELECT origin, destination, n, CASE WHEN spp*sll - spl*spl <= 1e-12*spp*sll THEN spy/(spp+sll) "
    "ELSE (spy*sll - sly*spl)/(spp*sll - spl*spl) END AS b_price, "
    "CASE WHEN spp*sll - spl*spl <= 1e-12*spp*sll THEN sly/(spp+sll) "
    "ELSE (sly*spp - spy*spl)/(spp*sll - spl*spl) END AS b_lag FROM sums)"
)

_REQ_DATE = ("CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
             "THEN TRY_STRPTIME(flight_date, '%Y-%m-%d')::DATE END")

# Advice for every request.
_ADVICE = (
    _CURRENT + ", " + _typed() + ", " + _SNAPS + ", "
    "req AS (SELECT r.*, " + _REQ_DATE + " AS parsed, m.b_price, m.b_lag, "
    "CASE WHEN r.origin IS NULL OR r.origin = '' OR r.destination IS NULL OR r.destination = '' "
    "OR r.flight_date IS NULL OR r.flight_date = '' THEN 'missing_parameter' "
    "WHEN m.origin IS NULL THEN 'unsupported_route' "
    "WHEN " + _REQ_DATE.replace("flight_date", "r.flight_date") + " IS NULL THEN 'bad_date' ELSE 'valid' END AS vstatus "
    "FROM advice_requests r LEFT JOIN current_models m ON r.origin = m.origin AND r.destination = m.destination), "
    "lookup AS (SELECT origin, destination, flight_date, snapshot_time, cheapest_fare FROM snaps "
    "WHERE snapshot_time IS NOT NULL AND flight_date IS NOT NULL), "
    "found AS (SELECT q.request_id, l.snapshot_time, l.cheapest_fare FROM (SELECT * FROM req WHERE vstatus = 'valid') q "
    "ASOF LEFT JOIN lookup l ON q.origin = l.origin AND q.destination = l.destination AND q.parsed = l.flight_date "
    "AND q.requested_at >= l.snapshot_time), "
    "adv AS (SELECT q.request_id, q.origin, q.destination, q.flight_date, q.requested_at, "
    "CASE WHEN q.vstatus <> 'valid' THEN q.vstatus WHEN f.cheapest_fare IS NULL THEN 'no_fare' ELSE 'ok' END AS status, "
    "CAST(date_diff('day', CAST(q.requested_at AS DATE), q.parsed) AS INTEGER) AS lag0, f.cheapest_fare AS price0, "
    "q.b_price, q.b_lag FROM req q LEFT JOIN found f ON q.request_id = f.request_id), "
    "advice AS (SELECT request_id, origin, destination, flight_date, requested_at, status, "
    "CASE WHEN status = 'ok' THEN lag0 END AS lag, CASE WHEN status = 'ok' THEN price0 END AS current_price, "
    "CASE WHEN status = 'ok' THEN b_price*price0 + b_lag*lag0 END AS predicted_min_price, "
    "CASE WHEN status = 'ok' THEN CASE WHEN b_price*price0 + b_lag*lag0 < price0 THEN 0 ELSE 1 END END AS code, "
    "CASE WHEN status <> 'ok' THEN status WHEN b_price*price0 + b_lag*lag0 < price0 THEN 'Recommendation: wait.' "
    "ELSE 'Recommendation: buy.' END AS message FROM adv)"
)

_ADVICE_SELECT = ("SELECT request_id, origin, destination, flight_date, requested_at, status, lag, current_price, "
                  "predicted_min_price, code, message FROM advice")

_LINES = (
    "split0 AS (SELECT file_name, string_split(regexp_replace(line, '(<#>)+$', ''), '<#>') AS f, "
    "regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS folder FROM offer_lines), "
    "lines AS (SELECT CASE WHEN strpos(folder, '_') > 0 THEN split_part(folder, '_', 1) END AS origin, "
    "CASE WHEN strpos(folder, '_') > 0 THEN substr(folder, strpos(folder, '_') + 1) END AS destination, "
    "f[1] AS flight_date, f[2] AS extraction_date_time, f[3] AS price, f[4] AS flight_number, f[5] AS airline, "
    "f[6] AS departure_time, f[7] AS arrival_time, f[8] AS origin_airport, f[9] AS destination_airport, "
    "len(f) AS nf FROM split0), "
    "line_offers AS (SELECT * FROM lines WHERE nf >= 9)"
)

_MSG = (
    "msg AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", key, value, "
    "CASE WHEN value IS NOT NULL THEN TRY_CAST(decode(value) AS JSON) END AS j, "
    "regexp_extract(topic, '([^-]+)-([^-]+)-[^-]+$', 1) AS origin, "
    "regexp_extract(topic, '([^-]+)-([^-]+)-[^-]+$', 2) AS destination FROM offer_messages), "
    "msg2 AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object, "
    "coalesce(json_type(j, '$.flight_date') = 'VARCHAR' AND json_type(j, '$.extraction_date_time') = 'VARCHAR' "
    "AND json_type(j, '$.price') = 'VARCHAR' AND json_type(j, '$.flight_number') = 'VARCHAR' "
    "AND json_type(j, '$.airline') = 'VARCHAR' AND json_type(j, '$.departure_time') = 'VARCHAR' "
    "AND json_type(j, '$.arrival_time') = 'VARCHAR' AND json_type(j, '$.origin_airport') = 'VARCHAR' "
    "AND json_type(j, '$.destination_airport') = 'VARCHAR', false) AS all_strings FROM msg)"
)


def _field(name: str) -> str:
    return "json_extract_string(j, '$." + name + "') AS " + name


_NINE = ", ".join(_field(n) for n in [
    "flight_date", "extraction_date_time", "price", "flight_number", "airline", "departure_time", "arrival_time",
    "origin_airport", "destination_airport"])

SQL: dict[str, str] = {}

SQL["derive_offer_fields"] = (
    "WITH " + _typed() + " SELECT origin, destination, edt AS extraction_date_time, price_text AS price, "
    "flight_number, airline, departure_time, arrival_time, origin_airport, destination_airport, fd AS flight_date, "
    "ed AS extraction_date, CAST(date_diff('day', ed, fd) AS INTEGER) AS lag, duration FROM typed")

SQL["eligible_offers"] = (
    "WITH " + _typed() + " SELECT origin, destination, fd_text AS flight_date, edt_raw AS extraction_date_time, "
    "price_text AS price, flight_number, airline, departure_time, arrival_time, origin_airport, "
    "destination_airport, duration FROM typed WHERE elig")

SQL["exclusion_share"] = (
    "WITH " + _typed() + " SELECT origin, destination, count(*) AS offers, count_if(airline = 'Renfe') AS rail, "
    "count_if(coalesce(contains(arrival_time, '+'), false)) AS overnight, "
    "count_if(duration IS NULL OR duration >= 4) AS long_trips, count_if(elig) AS eligible "
    "FROM typed GROUP BY origin, destination")

SQL["build_training_set_from_history"] = "WITH " + _typed() + ", " + _TRAIN + " " + _TRAINING_SELECT
SQL["write_training_csv"] = SQL["build_training_set_from_history"]

SQL["min_price_by_date"] = ("WITH " + _typed() + ", " + _TRAIN +
                            " SELECT origin, destination, fd AS flight_date, min_price FROM mins")

SQL["read_training_csv"] = ("WITH " + _typed() + ", " + _TRAIN +
                            " SELECT origin, destination, price, lag, min_price FROM labelled")

SQL["cheapest_fare_by_snapshot"] = (
    "WITH " + _typed() + ", " + _SNAPS +
    " SELECT origin, destination, flight_date, extraction_date_time, offers, cheapest_fare FROM snaps")

SQL["snapshot_profile"] = (
    "WITH " + _typed() + " SELECT origin, destination, TRY_STRPTIME(fd_text, '%Y-%m-%d')::DATE AS flight_date, "
    "edt AS extraction_date_time, count(*) AS offers, count(DISTINCT NULLIF(airline, '')) AS airlines, "
    "count_if(elig AND price_d IS NOT NULL) AS eligible_offers, min(price_d) AS cheapest_any, "
    "min(CASE WHEN elig THEN price_d END) AS cheapest_fare FROM typed GROUP BY origin, destination, fd_text, edt")

SQL["daily_cheapest_fares"] = (
    "WITH " + _typed() + " SELECT origin, destination, fd AS flight_date, ed AS capture_date, "
    "min(price_d) AS cheapest_fare, count(DISTINCT edt) AS searches FROM typed "
    "WHERE elig AND price_d IS NOT NULL AND fd IS NOT NULL AND ed IS NOT NULL "
    "GROUP BY origin, destination, fd, ed")

SQL["fare_drop_events"] = (
    "WITH " + _typed() + ", " + _SNAPS + ", s AS (SELECT *, lag(cheapest_fare) OVER (PARTITION BY origin, "
    "destination, flight_date ORDER BY snapshot_time) AS previous_fare FROM snaps WHERE cheapest_fare IS NOT NULL "
    "AND snapshot_time IS NOT NULL) SELECT origin, destination, flight_date, extraction_date_time, previous_fare, "
    "cheapest_fare AS fare, previous_fare - cheapest_fare AS fare_drop FROM s WHERE cheapest_fare < previous_fare")

SQL["route_price_alerts"] = (
    "WITH " + _typed() + ", " + _SNAPS + " SELECT a.alert_id, a.origin, a.destination, a.flight_date, "
    "s.extraction_date_time, s.cheapest_fare, a.max_price FROM fare_alerts a, snaps s WHERE a.origin = s.origin "
    "AND a.destination = s.destination AND a.flight_date = s.flight_date AND s.snapshot_time >= a.created_at "
    "AND s.cheapest_fare < a.max_price AND NOT isnan(a.max_price)")

SQL["fare_volatility"] = (
    "WITH " + _typed() + ", " + _SNAPS + " SELECT origin, destination, flight_date, count(*) AS snapshots, "
    "min(cheapest_fare) AS min_fare, max(cheapest_fare) AS max_fare, max(cheapest_fare) - min(cheapest_fare) "
    "AS fare_range, stddev_samp(cheapest_fare) AS fare_stddev FROM snaps WHERE cheapest_fare IS NOT NULL "
    "GROUP BY origin, destination, flight_date")

SQL["price_curve_by_lag"] = (
    "WITH " + _typed() + ", " + _SNAPS + ", s AS (SELECT *, CAST(date_diff('day', "
    "TRY_STRPTIME(substr(extraction_date_time, 1, 10), '%Y-%m-%d')::DATE, flight_date) AS INTEGER) AS lag "
    "FROM snaps WHERE cheapest_fare IS NOT NULL) SELECT origin, destination, lag, count(*) AS snapshots, "
    "min(cheapest_fare) AS min_fare, avg(cheapest_fare) AS avg_fare, max(cheapest_fare) AS max_fare FROM s "
    "WHERE lag IS NOT NULL GROUP BY origin, destination, lag")

SQL["route_fare_summary"] = (
    "WITH " + _typed() + " SELECT origin, destination, count(*) AS offers, count(DISTINCT (fd_text, edt)) AS "
    "snapshots, count(DISTINCT fd_text) AS flight_dates, count(price_d) AS priced_offers, "
    "count_if(price_d IS NOT NULL AND elig) AS eligible_offers, min(price_d) AS min_price, avg(price_d) AS "
    "avg_price, max(price_d) AS max_price FROM typed GROUP BY origin, destination")

SQL["carrier_price_ranking"] = (
    "WITH " + _typed() + ", a AS (SELECT origin, destination, airline, count(*) AS offers, min(price_d) AS "
    "min_price, avg(price_d) AS avg_price FROM typed WHERE price_d IS NOT NULL GROUP BY origin, destination, "
    "airline) SELECT *, CAST(rank() OVER (PARTITION BY origin, destination ORDER BY avg_price) AS INTEGER) AS "
    "price_rank FROM a")

SQL["dedupe_offer_history"] = (
    "SELECT origin, destination, flight_date, extraction_date_time, price, flight_number, airline, departure_time, "
    "arrival_time, origin_airport, destination_airport, count(*) AS copies FROM fare_offers GROUP BY ALL")

SQL["fit_route_models"] = ("WITH " + _typed() + ", " + _TRAIN + ", " + _FIT +
                           " SELECT origin, destination, b_price, b_lag, n FROM fit")
SQL["stream_route_model_sums"] = SQL["fit_route_models"]

SQL["load_route_models"] = "WITH " + _CURRENT + " SELECT * FROM current_models"

SQL["route_model_drift"] = (
    "WITH s AS (SELECT DISTINCT origin, destination, trained_at, b_price, b_lag, n FROM route_models), "
    "p AS (SELECT *, lag(trained_at) OVER w AS previous_trained_at, lag(b_price) OVER w AS pb, "
    "lag(b_lag) OVER w AS pl FROM s WINDOW w AS (PARTITION BY origin, destination ORDER BY trained_at)) "
    "SELECT origin, destination, trained_at, previous_trained_at, b_price, b_lag, b_price - pb AS price_change, "
    "b_lag - pl AS lag_change FROM p WHERE previous_trained_at IS NOT NULL")

SQL["predict_min_price"] = (
    "WITH " + _CURRENT + ", " + _typed() + ", " + _TRAIN + " SELECT l.origin, l.destination, l.flight_date, "
    "l.extraction_date_time, l.price, l.lag, l.min_price, m.b_price*l.price + m.b_lag*l.lag AS predicted_min_price "
    "FROM labelled l LEFT JOIN current_models m ON l.origin = m.origin AND l.destination = m.destination")

SQL["evaluate_route_models"] = (
    "WITH " + _CURRENT + ", " + _typed() + ", " + _TRAIN + ", e AS (SELECT l.origin, l.destination, "
    "m.b_price*l.price + m.b_lag*l.lag - l.min_price AS e FROM labelled l JOIN current_models m "
    "ON l.origin = m.origin AND l.destination = m.destination) SELECT origin, destination, count(*) AS rows, "
    "sqrt(avg(e*e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias FROM e GROUP BY origin, destination")

SQL["save_route_models"] = (
    "WITH " + _typed() + ", " + _TRAIN + ", " + _FIT + " SELECT origin, destination, b_price, b_lag, n, "
    "TIMESTAMP '2026-06-01 00:00:00' AS trained_at FROM fit UNION ALL SELECT origin, destination, b_price, b_lag, "
    "n, trained_at FROM route_models r WHERE NOT EXISTS (SELECT 1 FROM fit f WHERE f.origin = r.origin "
    "AND f.destination = r.destination)")

SQL["count_offers"] = (
    "WITH " + _LINES + " SELECT origin, destination, count(*) AS lines FROM lines GROUP BY origin, destination")

SQL["read_delimited_offers"] = (
    "WITH " + _LINES + " SELECT origin, destination, flight_date, " + _STRIP_EDT + " AS extraction_date_time, "
    + _PRICE + " AS price, flight_number, airline, departure_time, arrival_time, origin_airport, "
    "destination_airport FROM line_offers WHERE " + _PRICE + " IS NOT NULL")

SQL["build_training_set"] = ("WITH " + _LINES + ", " + _typed("line_offers") + ", " + _TRAIN + " " +
                             _TRAINING_SELECT)

SQL["land_offers"] = (
    "WITH " + _MSG + " SELECT origin, destination, " + _NINE + " FROM msg2 WHERE is_object AND all_strings")

SQL["streaming_cheapest_fare"] = (
    "WITH " + _MSG + ", landed AS (SELECT origin, destination, " + _NINE + " FROM msg2 WHERE is_object AND "
    "all_strings), " + _typed("landed") + " SELECT origin, destination, fd_text AS flight_date, "
    "min(price_d) AS cheapest_fare, max(edt) AS latest_capture FROM typed WHERE elig AND price_d IS NOT NULL "
    "GROUP BY origin, destination, fd_text")

SQL["register_offer_table"] = (
    "WITH " + _MSG + " SELECT origin, destination, TRY_STRPTIME(json_extract_string(j, '$.flight_date'), "
    "'%Y-%m-%d')::DATE AS flight_date, count(*) AS offers FROM msg2 WHERE is_object AND all_strings "
    "GROUP BY origin, destination, json_extract_string(j, '$.flight_date')")

SQL["compact_offer_history"] = (
    "SELECT origin, destination, flight_date, extraction_date_time, price, flight_number, airline, departure_time, "
    "arrival_time, origin_airport, destination_airport FROM fare_offers")

SQL["hourly_capture_counts"] = (
    "SELECT topic, date_trunc('hour', \"timestamp\") AS hour_start, count(*) AS messages FROM offer_messages "
    "GROUP BY ALL")


# Models of every Monday, fitted on the flights before it, and the labelled offers of any flight date.
_WEEKLY = (
    "el AS (SELECT origin, destination, fd, price_d AS p, date_diff('day', ed, fd) AS l, "
    "min(price_d) OVER (PARTITION BY origin, destination, fd) AS y FROM typed "
    "WHERE price_d IS NOT NULL AND fd IS NOT NULL AND ed IS NOT NULL AND elig), "
    "cut AS (SELECT CAST(unnest(generate_series(DATE '2026-03-09', DATE '2026-05-25', INTERVAL 7 DAY)) AS DATE) AS c), "
    "wsum AS (SELECT origin, destination, c, count(*) AS n, sum(p*p) AS pp, sum(p*l) AS pl, sum(CAST(l AS DOUBLE)*l) AS ll, "
    "sum(p*y) AS py, sum(l*y) AS ly FROM el JOIN cut ON fd < c GROUP BY origin, destination, c), "
    "wfit AS (SELECT origin, destination, c, n, "
    "CASE WHEN pp*ll - pl*pl <= 1e-12*pp*ll THEN py/(pp+ll) ELSE (py*ll - ly*pl)/(pp*ll - pl*pl) END AS bp, "
    "CASE WHEN pp*ll - pl*pl <= 1e-12*pp*ll THEN ly/(pp+ll) ELSE (ly*pp - py*pl)/(pp*ll - pl*pl) END AS bl FROM wsum)"
)

SQL["weekly_retraining_backtest"] = (
    "WITH " + _typed() + ", " + _WEEKLY + ", err AS (SELECT f.origin, f.destination, f.c, f.n, bp*p + bl*l - y AS e "
    "FROM wfit f JOIN el ON f.origin = el.origin AND f.destination = el.destination AND fd BETWEEN c AND c + 6) "
    "SELECT origin, destination, c AS cutoff, max(n) AS n_train, count(*) AS n_test, sqrt(avg(e*e)) AS rmse, "
    "avg(abs(e)) AS mae FROM err GROUP BY origin, destination, c")

SQL["simulate_buyer_savings"] = (
    "WITH " + _typed() + ", " + _SNAPS + ", " + _WEEKLY + ", seen AS (SELECT *, CAST(snapshot_time AS DATE) AS cd FROM snaps "
    "WHERE cheapest_fare IS NOT NULL AND snapshot_time IS NOT NULL AND CAST(snapshot_time AS DATE) <= flight_date), "
    "said AS (SELECT s.*, round(bp*cheapest_fare + bl*date_diff('day', cd, flight_date), 6) >= cheapest_fare AS buy "
    "FROM seen s JOIN wfit f ON s.origin = f.origin AND s.destination = f.destination "
    "AND f.c = (SELECT max(c) FROM cut WHERE c <= s.cd)), "
    "turn AS (SELECT *, row_number() OVER (PARTITION BY origin, destination, flight_date "
    "ORDER BY NOT buy, CASE WHEN buy THEN snapshot_time END, snapshot_time DESC) AS k FROM said) "
    "SELECT origin, destination, flight_date, count(*) AS searches, arg_min(cheapest_fare, snapshot_time) AS first_fare, "
    "max(CASE WHEN k = 1 THEN cheapest_fare END) AS paid_fare, min(cheapest_fare) AS lowest_fare, "
    "max(CASE WHEN k = 1 THEN extraction_date_time END) AS bought_at, bool_or(buy) AS advised FROM turn "
    "GROUP BY origin, destination, flight_date")

SQL["unreachable_label_report"] = (
    "WITH " + _typed() + ", " + _TRAIN + ", reach AS (SELECT *, min(price) OVER (PARTITION BY origin, destination, flight_date "
    "ORDER BY extraction_date_time DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM labelled) "
    "SELECT origin, destination, count(*) AS training_rows, count(*) FILTER (min_price < r) AS unreachable, "
    "avg(r - min_price) AS avg_gap FROM reach GROUP BY origin, destination")

SQL["strict_export_import"] = (
    "WITH " + _LINES + ", judged AS (SELECT *, nf >= 9 AND (" + _PRICE + ") IS NOT NULL AS good FROM lines) "
    "SELECT origin, destination, CASE WHEN bool_and(good) THEN 'ok' ELSE 'failed' END AS status, "
    "CASE WHEN bool_and(good) THEN count(*) ELSE 0 END AS offers FROM judged GROUP BY origin, destination")


SQL["keep_current_fares"] = (
    "WITH " + _MSG + ", landed AS (SELECT origin, destination, " + _NINE + " FROM msg2 WHERE is_object AND all_strings), "
    + _typed("landed") + ", found AS (SELECT origin, destination, fd_text AS flight_date, edt AS extraction_date_time, "
    "min(CASE WHEN elig THEN price_d END) AS cheapest_fare FROM typed "
    "WHERE TRY_STRPTIME(edt, '%Y-%m-%d,%H:%M:%S') IS NOT NULL GROUP BY origin, destination, fd_text, edt) "
    "SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY origin, destination, flight_date "
    "ORDER BY extraction_date_time DESC) = 1")

SQL["check_offer_schemas"] = (
    "WITH " + _MSG + ", t AS (SELECT topic, json_type(j, '$.currency') AS c, json_type(j, '$.price') AS p "
    "FROM msg2 WHERE is_object AND all_strings), "
    "bad AS (SELECT 'optional_currency' AS schema, topic, coalesce(c NOT IN ('VARCHAR', 'NULL'), false) AS b FROM t UNION ALL "
    "SELECT 'required_currency', topic, c IS DISTINCT FROM 'VARCHAR' FROM t UNION ALL SELECT 'no_airline', topic, false FROM t "
    "UNION ALL SELECT 'numeric_price', topic, p NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') FROM t) "
    "SELECT schema, topic, count(*) AS messages, count(*) FILTER (b) AS unreadable, NOT bool_or(b) AS compatible "
    "FROM bad GROUP BY schema, topic")


def expected_sql() -> dict[str, str]:
    """Every job name with its DuckDB SQL."""
    return dict(SQL)
