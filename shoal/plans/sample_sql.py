"""DuckDB statements of what the jobs on surveys, fish samples, trips, sensors
and model draws compute, over views named after the tables and with the jobs'
default parameters."""

from shoal.plans.catch_sql import WEIGHED
from shoal.plans.survey import SURVEY_BIOMASS_INDEX_SQL, TOW_DENSITY

#: Specimens once each, with zero-padded species code.
FISH = """
fish AS (SELECT DISTINCT ON (specimen_id) * REPLACE (
           CASE WHEN length(trim(spp)) >= 3 THEN trim(spp) ELSE lpad(trim(spp), 3, '0') END AS spp) FROM fish_specimens)"""

STRATUM_MOMENTS_SQL = f"""
WITH {TOW_DENSITY},
s AS (SELECT survey_id, year, stratum, count(*) AS n, avg(dens) * any_value(area) / 1000 AS biomass_t, coalesce(var_samp(dens), 0) AS var_raw,
             var_raw * any_value(area) ** 2 / count(*) / 1e6 AS var_t FROM d GROUP BY survey_id, year, stratum)
SELECT *, sqrt(var_t) / nullif(biomass_t, 0) AS cv FROM s
UNION ALL
SELECT survey_id, year, NULL, sum(n), sum(biomass_t), NULL, sum(var_t), sqrt(sum(var_t)) / nullif(sum(biomass_t), 0) FROM s GROUP BY survey_id, year"""

SURVEY_PMR_TABLES_SQL = f"""
WITH {TOW_DENSITY}
SELECT survey_id, year, stratum, count(*) AS n, avg((dens = 0)::INT) AS p, avg(dens) FILTER (dens > 0) AS mu,
       CASE WHEN count(*) FILTER (dens > 0) = 1 THEN 1 / sqrt(count(*)) ELSE stddev_samp(dens) FILTER (dens > 0) / mu END AS rho,
       any_value(area) AS area FROM d GROUP BY survey_id, year, stratum"""

HARMONIC_MEAN_DENSITY_SQL = f"""
WITH {TOW_DENSITY}
SELECT survey_id, year, count(*) FILTER (dens > 0) AS n, coalesce(1 / avg(1 / nullif(dens, 0)), 0) AS hm,
       sqrt(var_samp(1 / nullif(dens, 0)) / (count(nullif(dens, 0)) * avg(1 / nullif(dens, 0)) ** 4)) AS se
FROM d GROUP BY survey_id, year"""

RESCALE_SURVEY_INDEX_SQL = f"""
SELECT survey_id, year, biomass_t, coalesce((biomass_t - min(biomass_t) OVER w) / nullif(max(biomass_t) OVER w - min(biomass_t) OVER w, 0), 0) AS scaled
FROM ({SURVEY_BIOMASS_INDEX_SQL}) WINDOW w AS (PARTITION BY survey_id)"""

FLAG_BAD_TOWS_SQL = """
WITH t AS (SELECT DISTINCT ON (event_id) * FROM survey_sets),
m AS (SELECT event_id, year, speed, start_depth, stratum, date_diff('minute', start_ts, end_ts) AS minutes FROM t),
f AS (SELECT event_id, year, minutes, coalesce(abs(minutes) > 1440, false) AS long_tow,
             coalesce(speed * minutes / 60 NOT BETWEEN 0.9 AND 2.4, false) AS bad_distance,
             coalesce(start_depth < min_depth OR start_depth >= max_depth, false) AS bad_depth
      FROM m LEFT JOIN strata_areas USING (stratum))
SELECT * FROM f WHERE long_tow OR bad_distance OR bad_depth"""

RESTRATIFY_TOWS_SQL = """
WITH t AS (SELECT DISTINCT ON (event_id) event_id, survey_id, stratum,
                  coalesce((start_depth + end_depth) / 2, start_depth, end_depth) AS depth FROM survey_sets)
SELECT event_id, t.survey_id, depth, t.stratum, a.stratum AS new_stratum, t.stratum IS DISTINCT FROM a.stratum AS changed
FROM t LEFT JOIN strata_areas a ON a.survey_id = t.survey_id AND depth >= min_depth AND depth < max_depth"""

NEAREST_DEPTH_STRATUM_SQL = """
WITH t AS (SELECT DISTINCT ON (event_id) event_id, survey_id, start_depth FROM survey_sets WHERE start_depth IS NOT NULL)
SELECT event_id, t.survey_id, start_depth, a.stratum AS nearest, abs(start_depth - (min_depth + max_depth) / 2) AS distance
FROM t JOIN strata_areas a USING (survey_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY distance, a.stratum) = 1
    AND NOT bool_or(start_depth >= min_depth AND start_depth < max_depth) OVER (PARTITION BY event_id)"""

BIOSAMPLE_COUNTS_SQL = f"""
WITH {FISH}, f AS (SELECT * FROM fish WHERE spp = '417'),
long AS (SELECT year, specimen_id, sample_id, oto, age, unnest(['major', 'gear', 'ttype', 'ameth', 'sex']) AS dimension,
                unnest([major, gear, ttype, ameth, sex]) AS level FROM f)
SELECT year, dimension, level, count(*) AS specimens, count(DISTINCT sample_id) AS samples, count(*) FILTER (oto = 1) AS otoliths,
       count(age) AS ages FROM long GROUP BY year, dimension, level"""

SAMPLE_AGE_LISTS_SQL = f"""
WITH {FISH}
SELECT sample_id, array_to_string(list_sort(list(DISTINCT age)), ',') AS ages, count(*) AS n_aged
FROM fish WHERE age IS NOT NULL GROUP BY sample_id"""

CUMULATIVE_AGE_FREQUENCY_SQL = f"""
WITH {FISH}, t AS (SELECT spp, year, sex, least(age, 60)::INT AS age, count(*) AS n FROM fish WHERE age > 0 AND sex IN (1, 2) GROUP BY 1, 2, 3, 4)
SELECT *, sum(n) OVER (PARTITION BY spp, year, sex ORDER BY age) / sum(n) OVER (PARTITION BY spp, year, sex) AS cum FROM t"""

PROPORTIONS_AT_AGE_SQL = f"""
WITH {FISH}, f AS (SELECT year, major, age FROM fish WHERE spp = '417' AND age > 0 AND major IS NOT NULL),
p AS (SELECT year, major, age, count(*) / sum(count(*)) OVER (PARTITION BY year, major) AS p FROM f GROUP BY year, major, age)
SELECT year, age, sum(p) / any_value(majors) AS proportion
FROM p JOIN (SELECT year, count(DISTINCT major) AS majors FROM f GROUP BY year) USING (year) GROUP BY year, age"""

LENGTH_HISTOGRAMS_SQL = f"""
WITH {FISH}, t AS (SELECT spp, year, ttype, least(ceil(len / 2) * 2, 100) AS bin, count(*) AS n FROM fish WHERE len > 0 AND len <= 300 GROUP BY 1, 2, 3, 4)
SELECT *, n / sum(n) OVER w AS freq FROM t WINDOW w AS (PARTITION BY spp, year, ttype) QUALIFY sum(n) OVER w >= 50"""

MATURITY_BY_MONTH_SQL = f"""
WITH {FISH}, t AS (SELECT spp, sex, month(date)::INT AS month, mat, count(*) AS n FROM fish
                   WHERE mat BETWEEN 1 AND 7 AND sex IN (1, 2) AND date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, n / sum(n) OVER (PARTITION BY spp, sex, month) AS share FROM t"""

AGE_QUANTILES_SQL = f"""
WITH {FISH}
SELECT spp, year, major, count(*) AS n, avg(age) AS mean, quantile_cont(age, 0.05) AS q05, quantile_cont(age, 0.25) AS q25,
       quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75, quantile_cont(age, 0.95) AS q95
FROM fish WHERE age > 0 GROUP BY spp, year, major"""

LENGTH_WEIGHT_FITS_SQL = f"""
WITH {FISH}, f AS (SELECT spp, sex, ln(len) AS x, ln(wt) AS y, wt FROM fish WHERE wt > 0 AND len > 0 AND len <= 300),
g AS (SELECT * FROM f WHERE sex IN (1, 2) UNION ALL SELECT * REPLACE (0 AS sex) FROM f),
t AS (SELECT spp, sex, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, regr_sxx(y, x) AS sxx, avg(x) AS mx,
             greatest(regr_syy(y, x) - regr_sxy(y, x) ** 2 / regr_sxx(y, x), 0) AS rss, avg(wt) AS wt_mean
      FROM g GROUP BY spp, sex HAVING count(*) >= 3 AND count(DISTINCT x) >= 2)
SELECT spp, sex, n, a, b, sqrt(rss / (n - 2) * (1 / n + mx ** 2 / sxx)) AS se_a, sqrt(rss / (n - 2) / sxx) AS se_b, wt_mean FROM t"""

AGEING_PRECISION_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT * FROM age_reads WHERE age IS NOT NULL AND reader_id IS NOT NULL)
SELECT p.specimen_id, CASE WHEN length(trim(p.spp)) >= 3 THEN trim(p.spp) ELSE lpad(trim(p.spp), 3, '0') END AS spp, p.year, p.ameth,
       p.reader_id AS primary_reader, q.reader_id AS precision_reader, p.age AS primary_age, q.age AS precision_age, q.age - p.age AS diff
FROM r p JOIN r q ON p.specimen_id = q.specimen_id AND p.reading_type = 2 AND q.reading_type = 3 AND p.reader_id <> q.reader_id"""

#: Trips once each with the vessel name as it is compared.
TRIPS = """
trips AS (SELECT DISTINCT ON (trip_id) *, strip_accents(lower(trim(replace(vessel, chr(160), ' ')))) AS v FROM fishing_trips)"""

CORE_FLEET_VESSELS_SQL = f"""
WITH {TRIPS}, y AS (SELECT v, count(*) AS n FROM trips WHERE source = 'harvest_log' AND trip_type IN (1, 4, 5) AND fid = 1 AND v IS NOT NULL
                    GROUP BY v, year(depart_ts) HAVING count(*) >= 5)
SELECT v AS vessel, count(*) AS years, sum(n)::BIGINT AS trips FROM y GROUP BY v HAVING count(*) >= 3"""

MATCH_TRIPS_ACROSS_SOURCES_SQL = f"""
WITH {TRIPS}, m AS (
  SELECT d.trip_id, min(h.trip_id) FILTER (h.depart_ts::DATE = d.depart_ts::DATE) AS same_date,
         min(h.trip_id) FILTER (date_trunc('month', h.depart_ts) = date_trunc('month', d.depart_ts)) AS same_month
  FROM trips d LEFT JOIN trips h ON h.source = 'harvest_log' AND h.hail = d.hail AND h.v = d.v WHERE d.source = 'dockside' GROUP BY d.trip_id)
SELECT trip_id, coalesce(same_date, same_month, 0) AS matched_trip_id,
       CASE WHEN same_date IS NOT NULL THEN 'date' WHEN same_month IS NOT NULL THEN 'month' ELSE 'none' END AS match_level FROM m"""

CORRECT_TRIP_TYPES_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) trip_id, trip_type, gear, lower(coalesce(comment, '')) AS c FROM fishing_trips),
n AS (SELECT trip_id, trip_type, CASE WHEN c LIKE '%research%' OR c LIKE '%charter%' THEN 2 WHEN c LIKE '%experimental%' OR c LIKE '%exp.%' THEN 5
                                      WHEN trip_type = 4 AND gear IN (1, 6) THEN 1 ELSE trip_type END AS new_type FROM t)
SELECT *, new_type IS DISTINCT FROM trip_type AS changed FROM n"""

SENSOR_DEPTH_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * REPLACE (nullif(value, 0) AS value) FROM sensor_log),
t AS (SELECT min(event_id) AS event_id, avg(value) FILTER (attribute = 2) AS depth, avg(value) FILTER (attribute = 1) AS t,
             avg(value) FILTER (attribute = 3) AS s, avg(value) FILTER (attribute = 4) AS o FROM r GROUP BY file, ts)
SELECT event_id, ceil(depth)::INT AS depth_bin, avg(t) AS temperature, avg(s) AS salinity, avg(o) AS oxygen, count(*) AS n
FROM t WHERE depth IS NOT NULL GROUP BY 1, 2"""

STOCK_STATUS_SQL = """
WITH m AS (SELECT * FROM model_draws WHERE draw > 200),
last AS (SELECT run, max(year) AS year FROM m WHERE quantity = 'B' GROUP BY run),
r AS (SELECT b.run, b.year, b.value / k.value AS r FROM m b JOIN last USING (run, year) JOIN m k ON k.run = b.run AND k.draw = b.draw
      WHERE b.quantity = 'B' AND k.quantity = 'Bmsy' AND isfinite(b.value) AND isfinite(k.value) AND k.value > 0)
SELECT run, any_value(year) AS final_year, count(*) AS n, quantile_cont(r, 0.05) AS q05, quantile_cont(r, 0.25) AS q25, quantile_cont(r, 0.5) AS q50,
       quantile_cont(r, 0.75) AS q75, quantile_cont(r, 0.95) AS q95, avg((r < 0.4)::INT) AS p_critical,
       avg((r >= 0.4 AND r < 0.8)::INT) AS p_cautious, avg((r >= 0.8)::INT) AS p_healthy FROM r GROUP BY run"""

YEARLY_STATUS_MEDIANS_SQL = """
WITH m AS (SELECT * FROM model_draws WHERE draw > 200),
d AS (SELECT run, draw, max(value) FILTER (quantity = 'Bmsy') AS bmsy, max(value) FILTER (quantity = 'Umsy') AS umsy FROM m GROUP BY run, draw),
y AS (SELECT run, draw, year, max(value) FILTER (quantity = 'B') AS b, max(value) FILTER (quantity = 'U') AS u, bool_or(quantity = 'B') AS has_b
      FROM m WHERE quantity IN ('B', 'U') GROUP BY run, draw, year),
r AS (SELECT *, b / nullif(bmsy, 0) AS rb, u / nullif(umsy, 0) AS ru FROM y JOIN d USING (run, draw))
SELECT run, year, median(b) FILTER (isfinite(b)) AS b_median, median(u) FILTER (isfinite(u)) AS u_median,
       median(rb) FILTER (isfinite(rb)) AS b_ratio, median(ru) FILTER (isfinite(ru)) AS u_ratio
FROM r GROUP BY run, year HAVING bool_or(has_b)"""

WEIGHTED_MEAN_WEIGHT_SQL = f"""
WITH {FISH},
fit AS (SELECT spp, regr_intercept(ln(wt), ln(len)) AS a, regr_slope(ln(wt), ln(len)) AS b
        FROM fish WHERE wt > 0 AND len > 0 AND len <= 300 GROUP BY spp),
sample AS (SELECT spp, year, trip_id, sample_id, quarter(min(date)) AS q, avg(exp(a + b * ln(len))) AS m, avg(coalesce(nullif(catch_kg, 0), 1)) AS w
           FROM fish JOIN fit USING (spp) WHERE ttype IN (1, 4, 5) AND len > 0 AND len <= 300 AND date IS NOT NULL GROUP BY ALL),
trip AS (SELECT spp, year, q, trip_id, sum(m * w) / sum(w) AS m, sum(w) AS w FROM sample GROUP BY ALL),
quarters AS (SELECT spp, year, q, sum(m * w) / sum(w) AS m FROM trip GROUP BY ALL)
SELECT spp, year, avg(m) AS mean_wt FROM quarters WHERE m IS NOT NULL GROUP BY spp, year"""

#: Fish of species 417 with an age from an accepted method, and the catch that each sample stands for.
AGED = FISH + """,
aged AS (SELECT * REPLACE (least(age, 60) AS age) FROM fish
         WHERE spp = '417' AND sex IN (1, 2) AND (age > 0 AND ameth IN (3, 17) OR age BETWEEN 1 AND 3 AND ameth IN (1, 16))),
weight AS (SELECT sample_id, coalesce(nullif(avg(catch_kg), 0), 1) AS sw FROM aged GROUP BY sample_id)"""

#: From ``part`` (fish with year and stage ``part``) and ``share`` (weight of each part) to proportions of a year.
TWO_STAGES = """
cells AS (SELECT year, part, sample_id, sex, age, count(*) AS n FROM part GROUP BY ALL),
totals AS (SELECT year, part, sum(n) AS raw, sum(n * sw) AS weighted FROM cells JOIN weight USING (sample_id) GROUP BY ALL),
first AS (SELECT year, part, sex, age, sum(n) AS n, sum(n * sw) * any_value(raw / weighted) AS c
          FROM cells JOIN weight USING (sample_id) JOIN totals USING (year, part) GROUP BY ALL),
second AS (SELECT year, sex, age, sum(n)::BIGINT AS n, sum(c * coalesce(lw, 0)) AS c FROM first LEFT JOIN share USING (year, part) GROUP BY ALL)
SELECT year, sex, age, n, c / nullif(sum(c) OVER (PARTITION BY year), 0) AS proportion FROM second"""

SURVEY_AGE_COMPOSITION_SQL = f"""
WITH {AGED},
part AS (SELECT *, stratum AS part FROM aged WHERE ttype IN (2, 3) AND stratum IN (SELECT stratum FROM strata_areas)),
share AS (SELECT year, part, area AS lw FROM (SELECT DISTINCT year, part FROM part) JOIN strata_areas ON part = stratum), {TWO_STAGES}"""

_PERIOD = "ceil((dayofyear(date) - 0.5) / (366 / 4))"

COMMERCIAL_AGE_COMPOSITION_SQL = f"""
WITH {WEIGHED}, {AGED},
part AS (SELECT * REPLACE (year(date)::INT AS year), {_PERIOD} AS part FROM aged WHERE ttype IN (1, 4, 5) AND date IS NOT NULL),
share AS (SELECT year(date)::INT AS year, {_PERIOD} AS part, sum(c) AS lw FROM cur WHERE s = '417' AND source <> 'survey' GROUP BY ALL), {TWO_STAGES}"""

STRATIFIED_LENGTH_COMPOSITION_SQL = f"""
WITH {TOW_DENSITY}, {FISH},
f AS (SELECT d.survey_id, d.year, d.stratum, d.area, d.dens, fish.event_id, sample_id, ceil(len)::INT AS bin
      FROM fish JOIN d ON fish.event_id = d.event_id
      WHERE spp = '417' AND ttype IN (2, 3) AND len > 0 AND len <= 300 AND dens > 0),
sample AS (SELECT survey_id, year, stratum, any_value(area) AS area, any_value(dens) AS dens, event_id, sample_id, count(*) AS fish
           FROM f GROUP BY survey_id, year, stratum, event_id, sample_id),
stratum AS (SELECT survey_id, year, stratum, any_value(area) AS area, sum(dens) AS dens FROM sample GROUP BY survey_id, year, stratum),
ground AS (SELECT survey_id, year, sum(area) AS area FROM stratum GROUP BY ALL),
bins AS (SELECT f.survey_id, f.year, f.bin, sum(f.dens / m.fish / t.dens * t.area / g.area) AS proportion
         FROM f JOIN sample m USING (survey_id, year, stratum, event_id, sample_id) JOIN stratum t USING (survey_id, year, stratum)
         JOIN ground g USING (survey_id, year) GROUP BY f.survey_id, f.year, f.bin)
SELECT *, sum(bin * proportion) OVER (PARTITION BY survey_id, year) AS mean_len FROM bins"""
