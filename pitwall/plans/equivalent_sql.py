"""Plain-SQL statements of what the jobs return, for testing them.

Each constant is one self-contained query over the raw delivery tables
(``circuits``, ``races``, ``constructors``, ``drivers``, ``results``,
``pit_stops``, ``lap_times``, ``qualifying``), written for DuckDB and named
for what it computes.  They restate the processed state from scratch (window
functions instead of upserts, brute-force joins instead of carried-forward
totals), so agreement with the Spark jobs is a real check.  Columns that
hold the time of a run (``ingestion_date``, ``created_date``) have no
statement here.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Processed state after every delivery --------------------------------------------

RESULTS_STATE = """results_p AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position,
         positionText AS position_text, positionOrder AS position_order,
         CAST(points AS FLOAT) AS points, laps, time, milliseconds, fastestLap AS fastest_lap,
         rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
        FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                           ORDER BY resultId) AS rn1 FROM results)
        WHERE rn1 = 1)
  WHERE rn2 = 1)"""

LAPS_STATE = """laps_p AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                                     ORDER BY file_date DESC) AS rn FROM lap_times)
  WHERE rn = 1)"""

PITS_STATE = """pits_p AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
         file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop
                                     ORDER BY file_date DESC) AS rn FROM pit_stops)
  WHERE rn = 1)"""

QUALI_STATE = """quali_p AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId
                                     ORDER BY file_date DESC) AS rn FROM qualifying)
  WHERE rn = 1)"""

RACES_LATEST = """races_l AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name
  FROM races WHERE file_date = (SELECT max(file_date) FROM races))"""

CIRCUITS_LATEST = """circuits_l AS (
  SELECT circuitId AS circuit_id, name, location
  FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits))"""

DRIVERS_LATEST = """drivers_l AS (
  SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS name, nationality
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))"""

CONSTRUCTORS_LATEST = """constructors_l AS (
  SELECT constructorId AS constructor_id, name
  FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors))"""

# Each delivery's deduplicated results, and its denormalised and scored rows,
# each joined to that delivery's own snapshots.
DELIVERED_RESULTS = """dres AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                              ORDER BY resultId) AS rn FROM results)
  WHERE rn = 1)"""

RACE_RESULTS_BY_DELIVERY = """rr_d AS (
  SELECT x.raceId AS race_id, y.year AS race_year,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, c.name AS team,
         CAST(x.points AS FLOAT) AS points, x.position, x.file_date
  FROM dres x
  JOIN races y ON y.raceId = x.raceId AND y.file_date = x.file_date
  JOIN circuits ci ON ci.circuitId = y.circuitId AND ci.file_date = x.file_date
  JOIN drivers d ON d.driverId = x.driverId AND d.file_date = x.file_date
  JOIN constructors c ON c.constructorId = x.constructorId AND c.file_date = x.file_date)"""

RACE_RESULTS_STATE = """rr AS (
  SELECT * FROM (SELECT *, max(file_date) OVER (
    PARTITION BY race_id, driver_name, CASE WHEN driver_name IS NULL THEN file_date END) AS last_d
                 FROM rr_d)
  WHERE file_date = last_d)"""

SCORING_CHANGES = """chg AS (
  SELECT y.year AS race_year, c.name AS team_name, x.driverId AS driver_id,
         d.name.forename || ' ' || d.name.surname AS driver_name, x.raceId AS race_id,
         x.position, CAST(trunc(CAST(x.points AS FLOAT)) AS INTEGER) AS points,
         11 - x.position AS calculated_points, x.file_date
  FROM dres x
  JOIN drivers d ON d.driverId = x.driverId AND d.file_date = x.file_date
  JOIN constructors c ON c.constructorId = x.constructorId AND c.file_date = x.file_date
  JOIN races y ON y.raceId = x.raceId AND y.file_date = x.file_date
  WHERE x.position <= 10)"""

SCORED_STATE = """scored AS (
  SELECT arg_min_null(race_year, file_date) AS race_year,
         arg_min_null(team_name, file_date) AS team_name, driver_id,
         arg_min_null(driver_name, file_date) AS driver_name, race_id,
         arg_max_null(position, file_date) AS position,
         arg_max_null(points, file_date) AS points,
         arg_max_null(calculated_points, file_date) AS calculated_points
  FROM chg GROUP BY driver_id, race_id)"""

_SCORED = (DELIVERED_RESULTS, SCORING_CHANGES, SCORED_STATE)
_RACE_RESULTS = (DELIVERED_RESULTS, RACE_RESULTS_BY_DELIVERY, RACE_RESULTS_STATE)

DRIVER_STANDINGS_ROWS = """ds AS (
  SELECT race_year, driver_name, driver_nationality,
         CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, driver_name, driver_nationality)"""

CONSTRUCTOR_STANDINGS_ROWS = """cs AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, team)"""

# Queries ---------------------------------------------------------------------------

RACE_SUMMARY = _with(RESULTS_STATE, LAPS_STATE, RACES_LATEST, """agg AS (
  SELECT race_id,
    CASE WHEN count(*) FILTER (WHERE position = 1) = 1
         THEN max(CASE WHEN position = 1 THEN driver_id END) END AS winner_id,
    CASE WHEN count(*) FILTER (WHERE grid = 1) = 1
         THEN max(CASE WHEN grid = 1 THEN driver_id END) END AS pole_id,
    count(*) AS starters, count(position) AS classified
  FROM results_p GROUP BY race_id)""", """best AS (
  SELECT race_id, min(milliseconds) AS fastest_ms FROM laps_p GROUP BY race_id
  HAVING min(milliseconds) IS NOT NULL)""", """fid AS (
  SELECT l.race_id, CASE WHEN count(DISTINCT l.driver_id) = 1 THEN max(l.driver_id) END
         AS fastest_id
  FROM laps_p l JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.fastest_ms
  GROUP BY l.race_id)""") + """
SELECT r.race_id, r.race_year, r.round, a.winner_id, a.pole_id, a.starters, a.classified,
       b.fastest_ms, f.fastest_id
FROM races_l r JOIN agg a ON a.race_id = r.race_id
LEFT JOIN best b ON b.race_id = r.race_id LEFT JOIN fid f ON f.race_id = r.race_id"""

LAP_POSITION_CHANGES = _with(LAPS_STATE, """steps AS (
  SELECT race_id, driver_id, lap, position,
         CASE WHEN lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL
                   AND position IS NOT NULL THEN lag(position) OVER w - position END AS delta
  FROM laps_p WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))""") + """
SELECT race_id, driver_id,
       CAST(coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0) AS BIGINT) AS gained,
       CAST(coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0) AS BIGINT) AS lost,
       CAST(arg_min_null(position, lap) - arg_max_null(position, lap) AS INTEGER) AS net,
       count(delta) AS compared
FROM steps GROUP BY race_id, driver_id"""

DRIVER_CAREER_SUMMARY = _with(RESULTS_STATE, RACES_LATEST, DRIVERS_LATEST) + """
SELECT x.driver_id, max(d.name) AS driver_name, count(*) AS starts,
       count(*) FILTER (WHERE x.position = 1) AS wins,
       count(*) FILTER (WHERE x.position <= 3) AS podiums,
       count(*) FILTER (WHERE x.grid = 1) AS poles,
       CAST(sum(x.points) AS DOUBLE) AS points,
       min(r.race_year) AS first_season, max(r.race_year) AS last_season
FROM results_p x LEFT JOIN races_l r ON r.race_id = x.race_id
LEFT JOIN drivers_l d ON d.driver_id = x.driver_id
GROUP BY x.driver_id"""

CONSTRUCTOR_SEASON_SUMMARY = _with(RESULTS_STATE, RACES_LATEST, CONSTRUCTORS_LATEST) + """
SELECT x.constructor_id, r.race_year, max(c.name) AS team_name, count(*) AS entries,
       count(DISTINCT x.driver_id) AS drivers,
       count(*) FILTER (WHERE x.position = 1) AS wins,
       count(*) FILTER (WHERE x.position <= 3) AS podiums,
       CAST(sum(x.points) AS DOUBLE) AS points
FROM results_p x JOIN races_l r ON r.race_id = x.race_id
LEFT JOIN constructors_l c ON c.constructor_id = x.constructor_id
GROUP BY x.constructor_id, r.race_year"""

FASTEST_LAP_PER_RACE = _with(LAPS_STATE) + """
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds AS best_ms, l.time
FROM laps_p l JOIN (SELECT race_id, min(milliseconds) AS m FROM laps_p GROUP BY race_id) b
  ON b.race_id = l.race_id AND l.milliseconds = b.m"""

LAP_TIME_STATS = _with(LAPS_STATE, """b AS (
  SELECT race_id, driver_id, min(milliseconds) AS best FROM laps_p GROUP BY ALL)""") + """
SELECT l.race_id, l.driver_id, count(*) AS laps, min(l.milliseconds) AS best_ms,
       avg(l.milliseconds) AS mean_ms, stddev_samp(l.milliseconds) AS stddev_ms,
       avg(CASE WHEN l.lap <> 1 AND l.milliseconds * 100 <= b.best * 107
                THEN l.milliseconds END) AS clean_mean_ms
FROM laps_p l JOIN b ON b.race_id = l.race_id AND b.driver_id = l.driver_id
GROUP BY l.race_id, l.driver_id"""

PIT_STOP_SUMMARY = _with(PITS_STATE) + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, list(lap ORDER BY stop, lap) AS stop_laps
FROM pits_p GROUP BY race_id, driver_id"""

GRID_TO_FINISH_GAIN = _with(RESULTS_STATE, RACES_LATEST) + """
SELECT x.driver_id, r.race_year, count(*) AS finishes,
       CAST(sum(x.grid - x.position) AS BIGINT) AS total_gain,
       avg(x.grid - x.position) AS avg_gain, CAST(max(x.grid - x.position) AS INTEGER) AS best_gain
FROM results_p x JOIN races_l r ON r.race_id = x.race_id
WHERE x.position IS NOT NULL AND x.grid >= 1
GROUP BY x.driver_id, r.race_year"""

STANDINGS_PROGRESSION = _with(RESULTS_STATE, RACES_LATEST, """r AS (
  SELECT x.race_id, x.driver_id, y.race_year, y.round, x.points, x.position
  FROM results_p x JOIN races_l y ON y.race_id = x.race_id)""", """rounds AS (
  SELECT DISTINCT race_year, round FROM r)""", """st AS (
  SELECT rd.race_year, rd.round, p.driver_id, sum(p.points) AS cum_points,
         count(*) FILTER (WHERE p.position = 1) AS cum_wins
  FROM rounds rd JOIN r p ON p.race_year = rd.race_year AND p.round <= rd.round
  GROUP BY rd.race_year, rd.round, p.driver_id)""", """rk AS (
  SELECT *, rank() OVER (PARTITION BY race_year, round
                         ORDER BY cum_points DESC, cum_wins DESC) AS rank_after FROM st)""") + """
SELECT r.race_id, r.driver_id, r.race_year, r.round, CAST(rk.cum_points AS DOUBLE) AS cum_points,
       CAST(rk.cum_wins AS BIGINT) AS cum_wins, CAST(rk.rank_after AS INTEGER) AS rank_after
FROM r LEFT JOIN rk ON rk.race_year = r.race_year AND rk.round = r.round
  AND rk.driver_id = r.driver_id"""

TEAMMATE_HEAD_TO_HEAD = _with(RESULTS_STATE, RACES_LATEST, """best AS (
  SELECT race_id, constructor_id, driver_id, min(position_order) AS po,
         first(position ORDER BY position_order NULLS LAST, position NULLS LAST) AS pos
  FROM results_p GROUP BY race_id, constructor_id, driver_id)""") + """
SELECT a.constructor_id, y.race_year, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.po < b.po) AS a_ahead,
       count(*) FILTER (WHERE b.po < a.po) AS b_ahead,
       count(*) FILTER (WHERE a.pos IS NOT NULL AND b.pos IS NOT NULL) AS both_classified
FROM best a JOIN best b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
  AND a.driver_id < b.driver_id
JOIN races_l y ON y.race_id = a.race_id
GROUP BY a.constructor_id, y.race_year, a.driver_id, b.driver_id"""

CIRCUIT_LAP_RECORDS = _with(LAPS_STATE, RACES_LATEST, CIRCUITS_LATEST, """l AS (
  SELECT x.*, y.race_year, y.circuit_id FROM laps_p x JOIN races_l y ON y.race_id = x.race_id
  WHERE x.milliseconds IS NOT NULL)""") + """
SELECT l.circuit_id, c.name AS circuit_name, l.milliseconds AS record_ms, l.race_id,
       l.race_year, l.driver_id, l.lap
FROM l JOIN (SELECT circuit_id, min(milliseconds) AS m FROM l GROUP BY circuit_id) b
  ON b.circuit_id IS NOT DISTINCT FROM l.circuit_id AND l.milliseconds = b.m
LEFT JOIN circuits_l c ON c.circuit_id = l.circuit_id"""

GAP_TO_LEADER = _with(LAPS_STATE, """e AS (
  SELECT race_id, driver_id, lap,
         CAST(sum(coalesce(milliseconds, 0)) OVER (PARTITION BY race_id, driver_id ORDER BY lap
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
  FROM laps_p)""") + """
SELECT race_id, driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms,
       CAST(rank() OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms) AS INTEGER) AS lap_rank
FROM e"""

_MS = ("CASE WHEN regexp_full_match({c}, '([0-9]+):([0-5][0-9])\\.([0-9]{{3}})') THEN "
       "CAST(CAST(regexp_extract({c}, '^([0-9]+):', 1) AS BIGINT) * 60000 "
       "+ CAST(regexp_extract({c}, ':([0-9]{{2}})\\.', 1) AS BIGINT) * 1000 "
       "+ CAST(regexp_extract({c}, '\\.([0-9]{{3}})$', 1) AS BIGINT) AS INTEGER) END")

QUALIFYING_BEST_TIMES = _with(QUALI_STATE, f"""t AS (
  SELECT qualify_id, race_id, driver_id, {_MS.format(c='q1')} AS q1_ms,
         {_MS.format(c='q2')} AS q2_ms, {_MS.format(c='q3')} AS q3_ms FROM quali_p)""") + """
SELECT qualify_id, race_id, driver_id, q1_ms, q2_ms, q3_ms,
       CASE WHEN q1_ms IS NULL AND q2_ms IS NULL AND q3_ms IS NULL THEN NULL
            ELSE least(coalesce(q1_ms, 2147483647), coalesce(q2_ms, 2147483647),
                       coalesce(q3_ms, 2147483647)) END AS best_ms,
       CAST((q1_ms IS NOT NULL)::INT + (q2_ms IS NOT NULL)::INT + (q3_ms IS NOT NULL)::INT
            AS INTEGER) AS sessions
FROM t"""

HEAVY_HITTER_DRIVERS_BY_LAPS = _with(LAPS_STATE) + """
SELECT driver_id, count(*) AS est_rows, count(*) / (SELECT count(*) FROM laps_p) AS share
FROM laps_p GROUP BY driver_id HAVING count(*) / (SELECT count(*) FROM laps_p) >= 0.01"""

VALIDATE_RESULTS = """
SELECT resultId AS result_id, raceId AS race_id, file_date, rule FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL
         THEN 'null_id' END,
    CASE WHEN position IS NOT NULL AND position IS DISTINCT FROM positionOrder
         THEN 'position_mismatch' END,
    CASE WHEN coalesce(regexp_full_match(positionText, '[0-9]+'), false)
              AND (position IS NULL OR positionText <> CAST(position AS VARCHAR))
         THEN 'text_mismatch' END,
    CASE WHEN points IS NULL OR points < 0 OR points * 2 <> floor(points * 2)
         THEN 'bad_points' END,
    CASE WHEN coalesce(grid < 0 OR laps < 0, false) THEN 'negative_count' END,
    CASE WHEN coalesce((starts_with(time, '+') OR contains(time, ':'))
                       AND milliseconds IS NULL, false) THEN 'time_without_ms' END
  ], lambda x: x IS NOT NULL)) AS rule FROM results)"""

ORPHAN_RESULTS = _with(RESULTS_STATE, RACES_LATEST, CIRCUITS_LATEST, DRIVERS_LATEST,
                       CONSTRUCTORS_LATEST) + """
SELECT result_id, race_id, missing FROM (
  SELECT x.result_id, x.race_id, unnest(list_filter([
    CASE WHEN r.race_id IS NULL THEN 'race' END,
    CASE WHEN r.race_id IS NOT NULL AND c.circuit_id IS NULL THEN 'circuit' END,
    CASE WHEN d.driver_id IS NULL THEN 'driver' END,
    CASE WHEN k.constructor_id IS NULL THEN 'constructor' END], lambda m: m IS NOT NULL)) AS missing
  FROM results_p x LEFT JOIN races_l r ON r.race_id = x.race_id
  LEFT JOIN circuits_l c ON c.circuit_id = r.circuit_id
  LEFT JOIN drivers_l d ON d.driver_id = x.driver_id
  LEFT JOIN constructors_l k ON k.constructor_id = x.constructor_id)"""

VALIDATE_LAP_TIMES = """
WITH f AS (
  SELECT raceId, driverId, lap, file_date, list_filter([
    CASE WHEN milliseconds IS NULL OR milliseconds <= 0 THEN 'bad_ms' END,
    CASE WHEN lap IS NULL OR lap < 1 THEN 'bad_lap' END,
    CASE WHEN position IS NULL OR position < 1 THEN 'bad_position' END,
    CASE WHEN NOT coalesce(time = printf('%d:%02d.%03d', milliseconds // 60000,
                                         (milliseconds % 60000) // 1000, milliseconds % 1000),
                           false) THEN 'text_mismatch' END,
    CASE WHEN min((position, time, milliseconds)) OVER k
              IS DISTINCT FROM max((position, time, milliseconds)) OVER k
         THEN 'conflict' END], lambda x: x IS NOT NULL) AS rules
  FROM lap_times WINDOW k AS (PARTITION BY raceId, driverId, lap, file_date))
SELECT raceId AS race_id, driverId AS driver_id, lap, file_date, rule, count(*) AS rows
FROM (SELECT *, unnest(rules) AS rule FROM f)
GROUP BY raceId, driverId, lap, file_date, rule"""

UNPARSABLE_RACE_TIMES = """
SELECT raceId AS race_id, file_date, time FROM races
WHERE time IS NULL OR (time <> '\\N'
  AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))"""

NAMESAKE_COLLISIONS = _with(RESULTS_STATE, RACES_LATEST, DRIVERS_LATEST, """shared AS (
  SELECT name AS driver_name, count(DISTINCT driver_id) AS drivers FROM drivers_l
  WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT driver_id) >= 2)""", """s AS (
  SELECT d.name AS driver_name, x.race_id, x.driver_id FROM results_p x
  JOIN drivers_l d ON d.driver_id = x.driver_id JOIN shared ON shared.driver_name = d.name)""") + """
SELECT sh.driver_name, sh.drivers,
  (SELECT count(*) FROM (SELECT race_id FROM s WHERE s.driver_name = sh.driver_name
                         GROUP BY race_id HAVING count(DISTINCT driver_id) >= 2)) AS shared_races,
  (SELECT count(*) FROM (SELECT y.race_year FROM s JOIN races_l y ON y.race_id = s.race_id
                         WHERE s.driver_name = sh.driver_name GROUP BY y.race_year
                         HAVING count(DISTINCT s.driver_id) >= 2)) AS shared_seasons
FROM shared sh"""

RESULT_CORRECTIONS = _with(DELIVERED_RESULTS) + """
SELECT a.resultId AS result_id, a.file_date AS first_file_date, b.file_date AS last_file_date,
       a.position AS old_position, b.position AS new_position,
       a.positionOrder AS old_position_order, b.positionOrder AS new_position_order,
       CAST(a.points AS DOUBLE) AS old_points, CAST(b.points AS DOUBLE) AS new_points,
       (a.position IS DISTINCT FROM b.position OR a.positionText IS DISTINCT FROM b.positionText
        OR a.positionOrder IS DISTINCT FROM b.positionOrder OR a.points IS DISTINCT FROM b.points
        OR a.laps IS DISTINCT FROM b.laps OR a.time IS DISTINCT FROM b.time
        OR a.milliseconds IS DISTINCT FROM b.milliseconds) AS changed
FROM (SELECT resultId, min(file_date) AS f, max(file_date) AS l FROM dres GROUP BY resultId
      HAVING count(DISTINCT file_date) >= 2) k
JOIN dres a ON a.resultId = k.resultId AND a.file_date = k.f
JOIN dres b ON b.resultId = k.resultId AND b.file_date = k.l"""

LATE_FACT_ROWS = """
WITH first AS (SELECT raceId, min(file_date) AS results_file_date FROM results GROUP BY raceId),
f AS (SELECT 'lap_times' AS table_name, raceId, file_date FROM lap_times
      UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
      UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying)
SELECT f.table_name, f.raceId AS race_id, f.file_date, first.results_file_date, count(*) AS rows
FROM f JOIN first ON first.raceId = f.raceId
WHERE f.file_date > first.results_file_date
GROUP BY f.table_name, f.raceId, f.file_date, first.results_file_date"""

DRIVER_SNAPSHOT_CHANGES = """
WITH d AS (SELECT DISTINCT file_date FROM drivers),
p AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date FROM d),
v AS (SELECT driverId, file_date, driverRef, CAST(number AS VARCHAR) AS number, code,
             name.forename AS forename, name.surname AS surname,
             strftime(dob, '%Y-%m-%d') AS dob, nationality FROM drivers),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (val FOR column_name IN
        (driverRef, number, code, forename, surname, dob, nationality)))
SELECT n.driverId AS driver_id, n.file_date, n.column_name, o.val AS old_value,
       n.val AS new_value
FROM u n JOIN p ON p.file_date = n.file_date
JOIN u o ON o.driverId = n.driverId AND o.file_date = p.prev_date
  AND o.column_name = n.column_name
WHERE n.val IS DISTINCT FROM o.val"""

PARTITION_ROW_COUNTS = _with(RESULTS_STATE) + """
SELECT race_id, count(*) AS rows FROM results_p GROUP BY race_id"""

DUPLICATE_RESULT_KEYS = _with(RESULTS_STATE) + """
SELECT race_id, driver_id, count(*) AS rows FROM results_p GROUP BY race_id, driver_id
HAVING count(*) > 1"""

AFFECTED_SEASONS = _with(DELIVERED_RESULTS, RACE_RESULTS_BY_DELIVERY) + """
SELECT DISTINCT race_year FROM rr_d WHERE file_date = (SELECT max(file_date) FROM results)"""

DRIVER_STANDINGS = _with(*_RACE_RESULTS, DRIVER_STANDINGS_ROWS) + """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
               AS INTEGER) AS rank FROM ds"""

CONSTRUCTOR_STANDINGS = _with(*_RACE_RESULTS, CONSTRUCTOR_STANDINGS_ROWS) + """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC)
               AS INTEGER) AS rank FROM cs"""

SEASON_CHAMPIONS = _with(*_RACE_RESULTS, DRIVER_STANDINGS_ROWS, CONSTRUCTOR_STANDINGS_ROWS) + """
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM (
  SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rk
  FROM ds) WHERE rk = 1
UNION ALL
SELECT race_year, 'team', team, total_points, wins FROM (
  SELECT *, rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS rk
  FROM cs) WHERE rk = 1"""


def _dominant(key: str, min_races: int, where: str = "") -> str:
    return _with(*_SCORED) + f"""
SELECT {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored {where} GROUP BY {key} HAVING count(*) >= {min_races}"""


def _ranked(key: str, min_races: int, rank_col: str) -> str:
    return _with(*_SCORED) + f"""
SELECT {key}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points,
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS {rank_col}
FROM scored GROUP BY {key} HAVING count(*) >= {min_races}"""


def _trend(key: str, min_races: int, n: int) -> str:
    return _with(*_SCORED, f"""ranked AS (
  SELECT {key}, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rk
  FROM scored GROUP BY {key} HAVING count(*) >= {min_races})""") + f"""
SELECT race_year, {key}, count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM scored WHERE {key} IN (SELECT {key} FROM ranked WHERE rk <= {n})
GROUP BY race_year, {key}"""


DOMINANT_DRIVERS = _dominant("driver_name", 50)
DOMINANT_DRIVERS_PERIOD = _dominant("driver_name", 50, "WHERE race_year BETWEEN 2011 AND 2020")
DOMINANT_TEAMS = _dominant("team_name", 100)
RANKED_DRIVERS = _ranked("driver_name", 50, "driver_rank")
RANKED_TEAMS = _ranked("team_name", 100, "team_rank")
TOP_DRIVER_TREND = _trend("driver_name", 50, 10)
TOP_TEAM_TREND = _trend("team_name", 100, 5)

SCORED_CHANGE_SET_SIZE = _with(DELIVERED_RESULTS, SCORING_CHANGES) + """
SELECT d.file_date,
       (SELECT count(*) FROM chg WHERE chg.file_date = d.file_date) AS change_rows,
       (SELECT count(*) FROM (SELECT DISTINCT driver_id, race_id FROM chg
                              WHERE chg.file_date <= d.file_date)) AS table_rows
FROM (SELECT DISTINCT file_date FROM results) d"""

_PROCESSED_COUNTS = """
  SELECT 'circuits' AS table_name, count(*) AS rows FROM circuits
    WHERE file_date = (SELECT max(file_date) FROM circuits)
  UNION ALL SELECT 'races', count(*) FROM races
    WHERE file_date = (SELECT max(file_date) FROM races)
  UNION ALL SELECT 'constructors', count(*) FROM constructors
    WHERE file_date = (SELECT max(file_date) FROM constructors)
  UNION ALL SELECT 'drivers', count(*) FROM drivers
    WHERE file_date = (SELECT max(file_date) FROM drivers)
  UNION ALL SELECT 'results', count(*) FROM results_p
  UNION ALL SELECT 'pit_stops', count(*) FROM pits_p
  UNION ALL SELECT 'lap_times', count(*) FROM laps_p
  UNION ALL SELECT 'qualifying', count(*) FROM quali_p"""

TABLE_ROW_COUNTS = _with(RESULTS_STATE, LAPS_STATE, PITS_STATE, QUALI_STATE, *_RACE_RESULTS,
                         DRIVER_STANDINGS_ROWS, CONSTRUCTOR_STANDINGS_ROWS, *_SCORED[1:]) + \
    _PROCESSED_COUNTS + """
  UNION ALL SELECT 'race_results', count(*) FROM rr
  UNION ALL SELECT 'driver_standings', count(*) FROM ds
  UNION ALL SELECT 'constructor_standings', count(*) FROM cs
  UNION ALL SELECT 'calculated_race_results', count(*) FROM scored"""

LOAD_ALL_DELIVERIES = _with(RESULTS_STATE, LAPS_STATE, PITS_STATE, QUALI_STATE) + """
SELECT table_name, file_date, count(*) AS rows FROM (
  SELECT 'circuits' AS table_name, file_date FROM circuits
    WHERE file_date = (SELECT max(file_date) FROM circuits)
  UNION ALL SELECT 'races', file_date FROM races
    WHERE file_date = (SELECT max(file_date) FROM races)
  UNION ALL SELECT 'constructors', file_date FROM constructors
    WHERE file_date = (SELECT max(file_date) FROM constructors)
  UNION ALL SELECT 'drivers', file_date FROM drivers
    WHERE file_date = (SELECT max(file_date) FROM drivers)
  UNION ALL SELECT 'results', file_date FROM results_p
  UNION ALL SELECT 'pit_stops', file_date FROM pits_p
  UNION ALL SELECT 'lap_times', file_date FROM laps_p
  UNION ALL SELECT 'qualifying', file_date FROM quali_p)
GROUP BY table_name, file_date"""

INGEST_BATCH = _with(RESULTS_STATE, LAPS_STATE, PITS_STATE, QUALI_STATE, """last AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))""",
                     f"""stored AS ({_PROCESSED_COUNTS})""") + """
SELECT s.table_name, coalesce(x.delivered, 0) AS delivered, s.rows AS stored
FROM stored s LEFT JOIN (
  SELECT 'circuits' AS table_name, count(*) AS delivered FROM circuits
    WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'constructors', count(*) FROM constructors
    WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'results', count(*) FROM results WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'lap_times', count(*) FROM lap_times WHERE file_date = (SELECT d FROM last)
  UNION ALL SELECT 'qualifying', count(*) FROM qualifying
    WHERE file_date = (SELECT d FROM last)) x ON x.table_name = s.table_name"""

LIVE_RUNNING_ORDER = _with(LAPS_STATE) + """
SELECT race_id, driver_id, max(lap) AS laps_completed,
       arg_max_null(position, lap) AS last_position,
       CAST(sum(milliseconds) AS BIGINT) AS elapsed_ms, count(*) AS laps_received
FROM laps_p GROUP BY race_id, driver_id"""

LIVE_PIT_STOP_COUNTS = _with(PITS_STATE) + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS pit_ms,
       arg_max_null(lap, stop) AS last_stop_lap
FROM pits_p GROUP BY race_id, driver_id"""

SEASON_POINTS_SCALE = _with(RESULTS_STATE, RACES_LATEST, """v AS (
  SELECT y.race_year, x.position, x.points, count(*) AS n
  FROM results_p x JOIN races_l y ON y.race_id = x.race_id
  WHERE x.position IS NOT NULL AND x.points IS NOT NULL
  GROUP BY y.race_year, x.position, x.points)""") + """
SELECT race_year, position, sum(n) AS finishes,
       CAST(arg_min(points, (-n, points)) AS DOUBLE) AS usual_points,
       CAST(min(points) AS DOUBLE) AS min_points, CAST(max(points) AS DOUBLE) AS max_points
FROM v GROUP BY race_year, position"""

PIT_STOP_EXTREMES = _with(PITS_STATE, RESULTS_STATE, RACES_LATEST, """car AS (
  SELECT race_id, driver_id, arg_min(constructor_id, result_id) AS constructor_id
  FROM results_p GROUP BY race_id, driver_id)""", """s AS (
  SELECT c.constructor_id, y.race_year, p.driver_id, p.milliseconds
  FROM pits_p p JOIN car c ON c.race_id = p.race_id AND c.driver_id = p.driver_id
  JOIN races_l y ON y.race_id = p.race_id)""", """t AS (
  SELECT constructor_id, race_year, count(*) AS stops,
         count(*) FILTER (WHERE milliseconds >= 60000) AS red_flag_stops,
         min(milliseconds) FILTER (WHERE milliseconds < 60000) AS fastest_ms
  FROM s GROUP BY constructor_id, race_year)""") + """
SELECT t.constructor_id, t.race_year, t.stops, t.red_flag_stops, t.fastest_ms,
       (SELECT CASE WHEN count(DISTINCT s.driver_id) = 1 THEN max(s.driver_id) END FROM s
        WHERE s.constructor_id = t.constructor_id AND s.race_year = t.race_year
          AND s.milliseconds = t.fastest_ms) AS fastest_driver_id
FROM t"""

# Query name -> the statement of what it returns.
CHAMPIONS_UNDER_OTHER_SCALES = _with(RESULTS_STATE, RACES_LATEST, """r AS (
  SELECT race_year, driver_id, position, CAST(points AS DOUBLE) AS points
  FROM results_p JOIN races_l USING (race_id) WHERE position IS NOT NULL)""", """usual AS (
  SELECT race_year AS scale_year, position, points FROM (
    SELECT race_year, position, points, row_number() OVER (
      PARTITION BY race_year, position ORDER BY count(*) DESC, points DESC) AS rn
    FROM r WHERE points IS NOT NULL GROUP BY race_year, position, points) WHERE rn = 1)""", """years AS (
  SELECT DISTINCT race_year AS scale_year FROM r UNION ALL SELECT 0)""", """totals AS (
  SELECT r.race_year, y.scale_year, r.driver_id,
         sum(CASE WHEN y.scale_year = 0 THEN greatest(11 - r.position, 0)
                  ELSE coalesce(u.points, 0) END) AS total_points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM r CROSS JOIN years y LEFT JOIN usual u ON u.scale_year = y.scale_year AND u.position = r.position
  GROUP BY ALL)""", """champions AS (
  SELECT * FROM totals QUALIFY rank() OVER (
    PARTITION BY race_year, scale_year ORDER BY total_points DESC, wins DESC) = 1)""") + """
SELECT race_year, scale_year, driver_id, CAST(total_points AS DOUBLE) AS total_points, wins,
       NOT EXISTS (SELECT 1 FROM champions o WHERE o.race_year = c.race_year AND o.driver_id = c.driver_id
                   AND o.scale_year = o.race_year) AS changed FROM champions c"""

RECONCILE_RACE_TABLES = _with(RESULTS_STATE, LAPS_STATE, PITS_STATE, QUALI_STATE, """car AS (
  SELECT * FROM results_p QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1)""",
    """other AS (
  SELECT race_id, driver_id FROM laps_p UNION ALL SELECT race_id, driver_id FROM pits_p
  UNION ALL SELECT race_id, driver_id FROM quali_p)""", """driven AS (
  SELECT car.race_id, car.driver_id, car.laps, car.milliseconds, count(l.lap) AS n,
         count(l.milliseconds) AS timed, sum(l.milliseconds) AS total
  FROM car LEFT JOIN laps_p l ON l.race_id = car.race_id AND l.driver_id = car.driver_id GROUP BY ALL)""") + """
SELECT race_id, driver_id, 'no_result' AS rule, 0 AS expected, count(*) AS found FROM other
WHERE (race_id, driver_id) NOT IN (SELECT (race_id, driver_id) FROM car) GROUP BY race_id, driver_id
UNION ALL SELECT race_id, driver_id, 'lap_count', laps, n FROM driven
WHERE laps <> n AND race_id IN (SELECT race_id FROM laps_p)
UNION ALL SELECT race_id, driver_id, 'race_time', milliseconds, CAST(total AS BIGINT) FROM driven
WHERE laps = n AND n > 0 AND timed = n AND milliseconds <> total
UNION ALL SELECT car.race_id, car.driver_id, 'late_stop', car.laps, max(p.lap)
FROM car JOIN pits_p p ON p.race_id = car.race_id AND p.driver_id = car.driver_id AND p.lap > car.laps
GROUP BY ALL"""

BY_QUERY = {
    "champions_under_other_scales": CHAMPIONS_UNDER_OTHER_SCALES,
    "reconcile_race_tables": RECONCILE_RACE_TABLES,
    "race_summary": RACE_SUMMARY,
    "lap_position_changes": LAP_POSITION_CHANGES,
    "driver_career_summary": DRIVER_CAREER_SUMMARY,
    "constructor_season_summary": CONSTRUCTOR_SEASON_SUMMARY,
    "fastest_lap_per_race": FASTEST_LAP_PER_RACE,
    "lap_time_stats": LAP_TIME_STATS,
    "pit_stop_summary": PIT_STOP_SUMMARY,
    "grid_to_finish_gain": GRID_TO_FINISH_GAIN,
    "standings_progression": STANDINGS_PROGRESSION,
    "teammate_head_to_head": TEAMMATE_HEAD_TO_HEAD,
    "circuit_lap_records": CIRCUIT_LAP_RECORDS,
    "gap_to_leader": GAP_TO_LEADER,
    "qualifying_best_times": QUALIFYING_BEST_TIMES,
    "heavy_hitter_drivers_by_laps": HEAVY_HITTER_DRIVERS_BY_LAPS,
    "validate_results": VALIDATE_RESULTS,
    "orphan_results": ORPHAN_RESULTS,
    "validate_lap_times": VALIDATE_LAP_TIMES,
    "unparsable_race_times": UNPARSABLE_RACE_TIMES,
    "namesake_collisions": NAMESAKE_COLLISIONS,
    "result_corrections": RESULT_CORRECTIONS,
    "late_fact_rows": LATE_FACT_ROWS,
    "driver_snapshot_changes": DRIVER_SNAPSHOT_CHANGES,
    "partition_row_counts": PARTITION_ROW_COUNTS,
    "duplicate_result_keys": DUPLICATE_RESULT_KEYS,
    "affected_seasons": AFFECTED_SEASONS,
    "driver_standings": DRIVER_STANDINGS,
    "constructor_standings": CONSTRUCTOR_STANDINGS,
    "season_champions": SEASON_CHAMPIONS,
    "dominant_drivers": DOMINANT_DRIVERS,
    "dominant_drivers_period": DOMINANT_DRIVERS_PERIOD,
    "dominant_teams": DOMINANT_TEAMS,
    "ranked_drivers": RANKED_DRIVERS,
    "ranked_teams": RANKED_TEAMS,
    "top_driver_trend": TOP_DRIVER_TREND,
    "top_team_trend": TOP_TEAM_TREND,
    "scored_change_set_size": SCORED_CHANGE_SET_SIZE,
    "load_all_deliveries": LOAD_ALL_DELIVERIES,
    "ingest_batch": INGEST_BATCH,
    "process_delivery": TABLE_ROW_COUNTS,
    "rebuild_from_scratch": TABLE_ROW_COUNTS,
    "stream_driver_standings": DRIVER_STANDINGS,
    "standings_snapshot": DRIVER_STANDINGS,
    "season_points_scale": SEASON_POINTS_SCALE,
    "pit_stop_extremes": PIT_STOP_EXTREMES,
    "stream_constructor_standings": CONSTRUCTOR_STANDINGS,
    "live_running_order": LIVE_RUNNING_ORDER,
    "live_pit_stop_counts": LIVE_PIT_STOP_COUNTS,
}
