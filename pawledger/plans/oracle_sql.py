"""SQL statements (DuckDB dialect) that state what the notice queries return.

They run over the source tables registered as views under their own names
and serve as independent checks of the Spark jobs. Ties are rounded with an
integer formula, because DuckDB and Spark round binary doubles differently.
"""

# The deduplicated raw notices: first row per id in arrival order; rows tied
# in arrival order are re-landed copies, of which the earliest fetch is kept.
DEDUP_FIRST_NOTICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY desertionNo
                               ORDER BY load_id, fetch_year, page_no, item_no, fetched_at) AS rn
  FROM notice_raw)
WHERE rn = 1
"""

# Cleaned notices over the deduplicated rows.
CLEAN_NOTICES_SQL = f"""
WITH dedup AS ({DEDUP_FIRST_NOTICES_SQL}),
filled AS (
  SELECT * REPLACE (coalesce(age, '0') AS age,
                    coalesce(processState, '알 수 없음') AS processState,
                    coalesce(specialMark, '일반') AS specialMark)
  FROM dedup),
typed AS (
  SELECT *,
    TRY_CAST(split_part(happenYear, '.', 1) AS INTEGER) AS happen_year_int,
    substring(happenDt, 5, 2) AS happenMonth,
    TRY_CAST(regexp_extract(age, '([0-9]+)', 1) AS INTEGER) AS birthYear,
    TRY_CAST(regexp_extract(weight, '([0-9.]+)', 1) AS FLOAT) AS cleaned_weight,
    CASE WHEN regexp_full_match(noticeSdt, '[0-9]{{8}}')
         THEN TRY_STRPTIME(noticeSdt, '%Y%m%d')::DATE END AS start_date,
    CASE WHEN regexp_full_match(noticeEdt, '[0-9]{{8}}')
         THEN TRY_STRPTIME(noticeEdt, '%Y%m%d')::DATE END AS end_date
  FROM filled)
SELECT desertionNo, filename, happenDt, happenPlace, kindNm, colorNm, age, weight, noticeNo,
       noticeSdt, noticeEdt, popfile, processState, sexCd, neuterYn, specialMark, careNm,
       careTel, careAddr, orgNm, chargeNm, officetel, careRegNo,
       happen_year_int AS happenYear, upKindNm, happenMonth, birthYear,
       CAST(coalesce(happen_year_int - birthYear, 0) AS INTEGER) AS calculated_age,
       cleaned_weight, start_date, end_date,
       CAST(end_date - start_date AS INTEGER) AS stay_days
FROM typed
WHERE end_date - start_date >= 0
"""


def over_clean(select: str) -> str:
    """A statement over the cleaned notices, available as ``c``."""
    return f"WITH c AS ({CLEAN_NOTICES_SQL})\n{select}"


def rate(word: str, n: str = "count(*)") -> str:
    """100 x rows whose state contains ``word`` / ``n``, half up to 2 places."""
    k = f"count(*) FILTER (WHERE contains(processState, '{word}'))"
    return f"((20000 * {k} + {n}) // (2 * {n})) / 100.0"


def mean1(column: str) -> str:
    """Mean of a non-negative integer column, half up to 1 place."""
    return f"((20 * sum({column}) + count({column})) // (2 * count({column}))) / 10.0"


REGION_STATS_SQL = over_clean(f"""
SELECT orgNm, count(*)::BIGINT AS total_cases,
       {rate('입양')} AS adoption_rate, {rate('안락사')} AS euthanasia_rate,
       {rate('반환')} AS return_owner_rate,
       ((200 * count(*) FILTER (WHERE contains(processState, '안락사'))
         + nullif(count(*) FILTER (WHERE contains(processState, '자연사')), 0))
        // (2 * nullif(count(*) FILTER (WHERE contains(processState, '자연사')), 0))) / 100.0
         AS euthanasia_to_natural_ratio
FROM c GROUP BY orgNm
""")

TOP_AUTHORITIES_SQL = over_clean("""
SELECT orgNm, case_count, rank FROM (
  SELECT orgNm, count(*)::BIGINT AS case_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, orgNm ASC NULLS LAST) AS INTEGER) AS rank
  FROM c GROUP BY orgNm)
WHERE rank <= 15
""")

REGION_HEATMAP_SQL = over_clean("""
, top AS (
  SELECT orgNm FROM (
    SELECT orgNm, row_number() OVER (ORDER BY count(*) DESC, orgNm ASC NULLS LAST) AS rk
    FROM c GROUP BY orgNm)
  WHERE rk <= 15 AND orgNm IS NOT NULL)
SELECT orgNm, happenMonth, count(*)::BIGINT AS case_count
FROM c WHERE orgNm IN (SELECT orgNm FROM top)
GROUP BY orgNm, happenMonth
""")

KIND_STATS_SQL = over_clean(f"""
, k AS (
  SELECT *, CASE WHEN contains(kindNm, '믹스') THEN 'Mixed' ELSE 'Purebred' END AS is_mixed,
         CASE WHEN calculated_age <= 2 THEN 'Baby(0-2)' WHEN calculated_age <= 7 THEN 'Adult(3-7)'
              ELSE 'Senior(8+)' END AS age_group
  FROM c)
SELECT upKindNm AS upkindnm, is_mixed, age_group, count(*)::BIGINT AS total_cases,
       round(avg(cleaned_weight), 2) AS avg_weight, {mean1('stay_days')} AS avg_stay_days,
       {rate('입양')} AS adoption_rate, {rate('안락사')} AS euthanasia_rate,
       {rate('자연사')} AS natural_death_rate
FROM k GROUP BY ALL
""")

TRAIT_CASE_SQL = """
CASE WHEN contains(specialMark, '사나움') OR contains(specialMark, '입질') OR contains(specialMark, '경계')
          OR contains(specialMark, '짖음') THEN 'Behavioral_Issue'
     WHEN contains(specialMark, '피부병') OR contains(specialMark, '골절') OR contains(specialMark, '외상')
          OR contains(specialMark, '질병') THEN 'Medical_Issue'
     WHEN contains(specialMark, '온순') OR contains(specialMark, '애교') OR contains(specialMark, '친화')
          OR contains(specialMark, '사람좋아') THEN 'Socialized'
     ELSE 'Normal_Status' END
"""

KEYWORD_STATS_SQL = over_clean(f"""
SELECT {TRAIT_CASE_SQL} AS detailed_trait, count(*)::BIGINT AS total_cases,
       {mean1('stay_days')} AS avg_stay_days, {rate('입양')} AS adoption_rate,
       {rate('안락사')} AS euthanasia_probability
FROM c GROUP BY 1
""")

TIMELINE_STATS_SQL = over_clean("""
SELECT stay_days, CASE WHEN contains(processState, '입양') THEN 'Adoption' ELSE 'Euthanasia' END AS status_group,
       count(*)::BIGINT AS animal_count
FROM c WHERE contains(processState, '입양') OR contains(processState, '안락사')
GROUP BY 1, 2
""")

LEGAL_ZONE_STATS_SQL = over_clean(f"""
SELECT CASE WHEN stay_days <= 10 THEN '01_Within_Legal_Period(0-10d)'
            WHEN stay_days <= 20 THEN '02_Critical_Zone(11-20d)'
            ELSE '03_Long_Term_Overdue(>20d)' END AS legal_period_zone,
       count(*)::BIGINT AS zone_total_cases,
       {rate('입양')} AS zone_adoption_rate, {rate('안락사')} AS zone_euthanasia_rate
FROM c GROUP BY 1
""")

CLASSIFY_NOTICES_SQL = over_clean(f"""
SELECT desertionNo,
       CASE WHEN contains(kindNm, '믹스') THEN 'Mixed' ELSE 'Purebred' END AS is_mixed,
       CASE WHEN calculated_age <= 2 THEN 'Baby(0-2)' WHEN calculated_age <= 7 THEN 'Adult(3-7)'
            ELSE 'Senior(8+)' END AS age_group,
       {TRAIT_CASE_SQL} AS detailed_trait,
       CASE WHEN stay_days <= 10 THEN '01_Within_Legal_Period(0-10d)'
            WHEN stay_days <= 20 THEN '02_Critical_Zone(11-20d)'
            ELSE '03_Long_Term_Overdue(>20d)' END AS legal_period_zone,
       coalesce(contains(processState, '입양'), false) AS is_adoption,
       coalesce(contains(processState, '안락사'), false) AS is_euthanasia,
       coalesce(contains(processState, '반환'), false) AS is_returned,
       coalesce(contains(processState, '자연사'), false) AS is_natural_death
FROM c
""")

QUARANTINE_INVALID_NOTICES_SQL = f"""
WITH d AS ({DEDUP_FIRST_NOTICES_SQL}),
t AS (
  SELECT desertionNo, noticeSdt, noticeEdt,
    CASE WHEN regexp_full_match(noticeSdt, '[0-9]{{8}}') THEN TRY_STRPTIME(noticeSdt, '%Y%m%d')::DATE END AS s,
    CASE WHEN regexp_full_match(noticeEdt, '[0-9]{{8}}') THEN TRY_STRPTIME(noticeEdt, '%Y%m%d')::DATE END AS e
  FROM d)
SELECT desertionNo, noticeSdt, noticeEdt,
       CASE WHEN s IS NULL THEN 'start_invalid' WHEN e IS NULL THEN 'end_invalid' ELSE 'negative_stay' END AS reason
FROM t WHERE s IS NULL OR e IS NULL OR e < s
"""

REGION_STATS_TEXT_SQL = f"""
WITH r AS ({REGION_STATS_SQL})
SELECT orgNm, total_cases,
       CAST(adoption_rate AS DECIMAL(18, 2))::VARCHAR AS adoption_rate,
       CAST(euthanasia_rate AS DECIMAL(18, 2))::VARCHAR AS euthanasia_rate,
       CAST(return_owner_rate AS DECIMAL(18, 2))::VARCHAR AS return_owner_rate,
       CASE WHEN euthanasia_to_natural_ratio IS NULL THEN NULL
            WHEN euthanasia_to_natural_ratio = floor(euthanasia_to_natural_ratio)
              THEN CAST(euthanasia_to_natural_ratio AS DECIMAL(18, 1))::VARCHAR
            WHEN euthanasia_to_natural_ratio * 10 = floor(euthanasia_to_natural_ratio * 10)
              THEN CAST(euthanasia_to_natural_ratio AS DECIMAL(18, 1))::VARCHAR
            ELSE CAST(euthanasia_to_natural_ratio AS DECIMAL(18, 2))::VARCHAR END AS euthanasia_to_natural_ratio
FROM r
"""

# Events once per update_id (repeats are identical copies).
EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn
  FROM notice_updates)
WHERE rn = 1
"""

UPDATE_DELIVERY_LAG_SQL = f"""
WITH e AS ({EVENTS_SQL})
SELECT source, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000)::BIGINT AS n_late,
       max(epoch_us(received_at) - epoch_us(changed_at)) / 3600000000.0 AS max_lag_hours
FROM e GROUP BY source
"""

MERGE_NOTICE_UPDATES_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL}),
e AS (SELECT * FROM ({EVENTS_SQL}) WHERE processState IS NOT NULL),
l AS (SELECT desertionNo, arg_max(processState, (changed_at, update_id)) AS st, max(changed_at) AS at,
             count(*)::BIGINT AS n FROM e GROUP BY desertionNo)
SELECT c.desertionNo, coalesce(l.st, c.processState) AS processState, l.at AS last_changed_at,
       coalesce(l.n, 0)::BIGINT AS n_updates
FROM c LEFT JOIN l ON c.desertionNo = l.desertionNo
"""

NOTICE_STATE_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE processState IS NOT NULL),
k AS (
  SELECT * FROM (
    SELECT desertionNo, changed_at, update_id, processState,
           lag(processState) OVER (PARTITION BY desertionNo ORDER BY changed_at, update_id) AS prev
    FROM e)
  WHERE prev IS NULL OR prev <> processState)
SELECT desertionNo,
       CAST(row_number() OVER (PARTITION BY desertionNo ORDER BY changed_at, update_id) AS INTEGER) AS seq,
       processState, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY desertionNo ORDER BY changed_at, update_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY desertionNo ORDER BY changed_at, update_id) IS NULL AS is_current
FROM k
"""

OPEN_NOTICES_AS_OF_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL}),
e AS (SELECT * FROM ({EVENTS_SQL})
      WHERE processState IS NOT NULL AND changed_at <= TIMESTAMP '2026-01-01 00:00:00'),
l AS (SELECT desertionNo, arg_max(processState, (changed_at, update_id)) AS st FROM e GROUP BY desertionNo),
s AS (SELECT c.*, coalesce(l.st, c.processState) AS state_as_of
      FROM c LEFT JOIN l ON c.desertionNo = l.desertionNo)
SELECT desertionNo, state_as_of, orgNm, careRegNo,
       CAST(DATE '2026-01-01' - start_date AS INTEGER) AS days_open
FROM s WHERE contains(state_as_of, '보호중')
"""

TIME_TO_OUTCOME_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL}),
e AS (SELECT * FROM ({EVENTS_SQL}) WHERE contains(processState, '종료')),
f AS (SELECT desertionNo, arg_min(processState, (changed_at, update_id)) AS st, min(changed_at) AS at
      FROM e GROUP BY desertionNo)
SELECT c.desertionNo, f.st AS outcome_state, f.at AS outcome_at,
       CAST(CAST(f.at AS DATE) - c.start_date AS INTEGER) AS days_to_outcome
FROM c JOIN f ON c.desertionNo = f.desertionNo
"""

FOUND_DATE_SQL = ("CASE WHEN regexp_full_match(happenDt, '[0-9]{8}') "
                  "THEN TRY_STRPTIME(happenDt, '%Y%m%d')::DATE END")

DAILY_INTAKE_CALENDAR_SQL = over_clean(f"""
, f AS (SELECT {FOUND_DATE_SQL} AS day, count(*) AS n FROM c GROUP BY 1)
SELECT d.day, coalesce(f.n, 0)::BIGINT AS n_found, d.is_holiday, d.holiday_name, d.is_vacation, d.weekday
FROM calendar_days d LEFT JOIN f ON d.day = f.day
""")

HOLIDAY_SURGE_SUMMARY_SQL = f"""
WITH d AS ({DAILY_INTAKE_CALENDAR_SQL}),
s AS (SELECT CASE WHEN is_holiday THEN 'holiday' WHEN is_vacation THEN 'vacation' ELSE 'other' END AS day_type,
             count(*)::BIGINT AS n_days, sum(n_found)::BIGINT AS n_found
      FROM d GROUP BY 1)
SELECT day_type, n_days, n_found, n_found / n_days AS mean_per_day,
       (n_found / n_days) / nullif((SELECT n_found / n_days FROM s WHERE day_type = 'other'), 0) AS ratio_to_other
FROM s
"""

PROVINCE_INCIDENCE_ADOPTION_SQL = over_clean("""
, o AS (SELECT orgNm, count(*) AS n, count(*) FILTER (WHERE contains(processState, '입양')) AS a
        FROM c GROUP BY orgNm),
p AS (SELECT a.uprNm, sum(a.population)::BIGINT AS population, coalesce(sum(o.n), 0)::BIGINT AS n_cases,
             coalesce(sum(o.a), 0) AS adopted
      FROM authorities a LEFT JOIN o ON a.orgNm = o.orgNm
      WHERE a.population IS NOT NULL GROUP BY a.uprNm)
SELECT uprNm, population, n_cases, 10000.0 * n_cases / population AS cases_per_10k,
       100.0 * adopted / nullif(n_cases, 0) AS adoption_rate
FROM p
""")

INCIDENCE_ADOPTION_CORRELATION_SQL = f"""
WITH p AS ({PROVINCE_INCIDENCE_ADOPTION_SQL})
SELECT count(*)::BIGINT AS n_provinces,
       CASE WHEN count(*) >= 2 AND stddev_samp(cases_per_10k) > 0 AND stddev_samp(adoption_rate) > 0
            THEN corr(cases_per_10k, adoption_rate) END AS pearson_r
FROM p WHERE adoption_rate IS NOT NULL
"""

AUTHORITY_RANK_IN_PROVINCE_SQL = over_clean("""
, o AS (SELECT orgNm, count(*)::BIGINT AS n_cases FROM c GROUP BY orgNm),
j AS (SELECT o.orgNm, a.uprNm, o.n_cases FROM o JOIN authorities a ON o.orgNm = a.orgNm)
SELECT orgNm, uprNm, n_cases,
       CAST(rank() OVER (PARTITION BY uprNm ORDER BY n_cases DESC) AS INTEGER) AS rank_in_province,
       100.0 * n_cases / sum(n_cases) OVER (PARTITION BY uprNm) AS share_pct
FROM j
""")

AUTHORITY_NAME_VARIANTS_SQL = """
WITH n AS (SELECT orgNm, count(*)::BIGINT AS n_rows FROM notice_raw WHERE orgNm IS NOT NULL GROUP BY orgNm),
u AS (SELECT * FROM n WHERE orgNm NOT IN (SELECT orgNm FROM authorities))
SELECT u.orgNm, u.n_rows, a.orgNm AS matched_orgNm
FROM u LEFT JOIN authorities a
  ON regexp_replace(regexp_replace(u.orgNm, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g'),
                    '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g') = a.orgNm
"""

BREED_OUTCOMES_SQL = over_clean(f"""
, b AS (SELECT *, trim(regexp_replace(kindNm, '^\\s*\\[[^\\]]*\\]', '')) AS breed FROM c)
SELECT upKindNm, breed, count(*)::BIGINT AS total_cases, {rate('입양')} AS adoption_rate,
       {rate('안락사')} AS euthanasia_rate, {mean1('stay_days')} AS avg_stay_days
FROM b GROUP BY ALL
""")

WEIGHT_BAND_OUTCOMES_SQL = over_clean(f"""
, b AS (SELECT *, CASE WHEN cleaned_weight IS NULL THEN 'unknown' WHEN cleaned_weight < 5 THEN '0-5kg'
                       WHEN cleaned_weight < 10 THEN '5-10kg' WHEN cleaned_weight < 20 THEN '10-20kg'
                       ELSE '20kg+' END AS weight_band FROM c)
SELECT upKindNm, weight_band, count(*)::BIGINT AS total_cases, {rate('입양')} AS adoption_rate,
       {rate('안락사')} AS euthanasia_rate
FROM b GROUP BY ALL
""")

SEX_NEUTER_OUTCOMES_SQL = over_clean(f"""
SELECT sexCd, neuterYn, count(*)::BIGINT AS total_cases, {rate('입양')} AS adoption_rate,
       {rate('안락사')} AS euthanasia_rate, {rate('반환')} AS return_owner_rate,
       {mean1('stay_days')} AS avg_stay_days
FROM c GROUP BY ALL
""")

AGE_OUTCOME_CURVE_SQL = over_clean(f"""
SELECT calculated_age, count(*)::BIGINT AS total_cases, {rate('입양')} AS adoption_rate,
       {rate('안락사')} AS euthanasia_rate
FROM c GROUP BY ALL
""")

TOP_HAPPEN_PLACES_SQL = over_clean("""
SELECT * FROM (
  SELECT happenPlace, count(*)::BIGINT AS n_found,
         CAST(row_number() OVER (ORDER BY count(*) DESC, happenPlace) AS INTEGER) AS rank
  FROM c WHERE happenPlace IS NOT NULL GROUP BY happenPlace)
WHERE rank <= 20
""")

SHELTER_VOLUMES_SQL = over_clean(f"""
, s AS (SELECT careRegNo, count(*)::BIGINT AS total_cases,
               count(*) FILTER (WHERE contains(processState, '보호중'))::BIGINT AS in_care,
               {rate('입양')} AS adoption_rate, {mean1('stay_days')} AS avg_stay_days
        FROM c WHERE careRegNo IS NOT NULL GROUP BY careRegNo),
n AS (SELECT careRegNo, careNm FROM (
        SELECT careRegNo, careNm, row_number() OVER (PARTITION BY careRegNo ORDER BY count(*) DESC, careNm) AS rk
        FROM c WHERE careRegNo IS NOT NULL AND careNm IS NOT NULL GROUP BY careRegNo, careNm)
      WHERE rk = 1)
SELECT s.careRegNo, n.careNm, total_cases, in_care, adoption_rate, avg_stay_days
FROM s LEFT JOIN n ON s.careRegNo = n.careRegNo
""")

SHELTER_DAILY_LOAD_SQL = over_clean("""
, d AS (SELECT careRegNo, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM c WHERE careRegNo IS NOT NULL)
SELECT careRegNo, day, count(*)::BIGINT AS n_open FROM d GROUP BY ALL
""")

MONTHLY_SPECIES_TREND_SQL = over_clean(f"""
SELECT strftime({FOUND_DATE_SQL}, '%Y-%m') AS year_month, upKindNm, count(*)::BIGINT AS n_found
FROM c WHERE {FOUND_DATE_SQL} IS NOT NULL GROUP BY ALL
""")

AUTHORITY_YEARLY_CHANGE_SQL = over_clean("""
, y AS (SELECT orgNm, happenYear, count(*)::BIGINT AS n_cases FROM c WHERE happenYear IS NOT NULL GROUP BY ALL),
j AS (SELECT y.*, p.n_cases AS prev_cases FROM y LEFT JOIN y p
      ON y.orgNm IS NOT DISTINCT FROM p.orgNm AND y.happenYear = p.happenYear + 1)
SELECT orgNm, happenYear, n_cases, prev_cases,
       sign(n_cases - prev_cases) * ((20000 * abs(n_cases - prev_cases) + prev_cases) // (2 * prev_cases)) / 100.0
         AS change_pct
FROM j
""")

STAY_DAYS_PERCENTILES_SQL = over_clean("""
, r AS (SELECT upKindNm, stay_days, row_number() OVER (PARTITION BY upKindNm ORDER BY stay_days) AS pos,
               count(*) OVER (PARTITION BY upKindNm) AS n FROM c)
SELECT upKindNm, max(n)::BIGINT AS n,
       CAST(max(stay_days) FILTER (WHERE pos = ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(max(stay_days) FILTER (WHERE pos = ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(max(stay_days) AS INTEGER) AS max_days
FROM r GROUP BY upKindNm
""")

KEYWORD_HIT_COUNTS_SQL = over_clean("""
, k(keyword, trait_class) AS (VALUES
  ('사나움', 'Behavioral_Issue'), ('입질', 'Behavioral_Issue'), ('경계', 'Behavioral_Issue'),
  ('짖음', 'Behavioral_Issue'), ('피부병', 'Medical_Issue'), ('골절', 'Medical_Issue'),
  ('외상', 'Medical_Issue'), ('질병', 'Medical_Issue'), ('온순', 'Socialized'), ('애교', 'Socialized'),
  ('친화', 'Socialized'), ('사람좋아', 'Socialized'))
SELECT k.keyword, k.trait_class, (SELECT count(*) FROM c WHERE contains(c.specialMark, k.keyword))::BIGINT AS n_rows
FROM k
""")

CONFLICTING_STATE_NOTICES_SQL = """
WITH r AS (
  SELECT desertionNo, processState,
         row_number() OVER (PARTITION BY desertionNo
                            ORDER BY load_id, fetch_year, page_no, item_no, processState NULLS FIRST) AS first_pos,
         row_number() OVER (PARTITION BY desertionNo
                            ORDER BY load_id DESC, fetch_year DESC, page_no DESC, item_no DESC,
                                     processState DESC NULLS LAST) AS last_pos
  FROM notice_raw WHERE desertionNo IS NOT NULL)
SELECT desertionNo, count(*)::BIGINT AS n_rows, count(DISTINCT processState)::BIGINT AS n_states,
       max(processState) FILTER (WHERE first_pos = 1) AS first_state,
       max(processState) FILTER (WHERE last_pos = 1) AS last_state
FROM r GROUP BY desertionNo HAVING count(DISTINCT processState) >= 2
"""

# Unicode white space (the White_Space property) as an RE2 class.
_WHITE_SQL = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_SOURCE_FIELDS_SQL = ("desertionNo", "filename", "happenDt", "happenPlace", "kindNm", "colorNm", "age", "weight",
                      "noticeNo", "noticeSdt", "noticeEdt", "popfile", "processState", "sexCd", "neuterYn",
                      "specialMark", "careNm", "careTel", "careAddr", "orgNm", "chargeNm", "officetel",
                      "careRegNo", "happenYear", "upKindNm")


def _invalid_sql(c: str) -> str | None:
    """Predicate of a malformed value of field ``c``; None when it has no rule."""
    date = f"NOT coalesce(regexp_full_match({c}, '[0-9]{{8}}') AND TRY_STRPTIME({c}, '%Y%m%d') IS NOT NULL, false)"
    rules = {
        "happenDt": date, "noticeSdt": date, "noticeEdt": date,
        "happenYear": f"NOT regexp_full_match({c}, '[0-9]+(\\.0)?')",
        "age": f"NOT regexp_matches({c}, '[0-9]')",
        "weight": f"TRY_CAST(regexp_extract({c}, '([0-9.]+)', 1) AS FLOAT) IS NULL",
        "sexCd": f"{c} NOT IN ('M', 'F', 'Q')",
        "neuterYn": f"{c} NOT IN ('Y', 'N', 'U')",
    }
    return rules.get(c)


def _field_quality_sql(c: str) -> str:
    blank = f"regexp_full_match({c}, '{_WHITE_SQL}*')"
    rule = _invalid_sql(c)
    invalid = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND {rule})::BIGINT" if rule
               else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
            f"count(*) FILTER (WHERE {blank})::BIGINT AS n_blank, {invalid} AS n_invalid FROM notice_raw")


VALIDATE_NOTICE_FIELDS_SQL = "\nUNION ALL\n".join(_field_quality_sql(c) for c in _SOURCE_FIELDS_SQL)

STREAM_DEDUP_NOTICES_SQL = f"SELECT {', '.join(_SOURCE_FIELDS_SQL)} FROM ({DEDUP_FIRST_NOTICES_SQL})"

STREAM_AUTHORITY_COUNTS_SQL = """
SELECT orgNm, count(*)::BIGINT AS n_rows, count(DISTINCT desertionNo)::BIGINT AS n_notices
FROM notice_raw GROUP BY orgNm
"""

STREAM_HOURLY_FETCH_COUNTS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, count(*)::BIGINT AS n_rows
FROM notice_raw GROUP BY 1
"""

STREAM_APPLY_UPDATES_SQL = f"""
SELECT desertionNo, arg_max(processState, (changed_at, update_id)) AS processState, max(changed_at) AS changed_at
FROM ({EVENTS_SQL}) WHERE processState IS NOT NULL GROUP BY desertionNo
"""

# Alerts count by when a change was received, up to the last one received.
STREAM_OVERDUE_NOTICES_SQL = f"""
WITH c AS (SELECT *, CAST(end_date + 1 AS TIMESTAMP) AS due_at FROM ({CLEAN_NOTICES_SQL})),
o AS (SELECT desertionNo, min(received_at) AS cleared_at FROM notice_updates
      WHERE NOT contains(processState, '보호중') GROUP BY desertionNo)
SELECT c.desertionNo, careRegNo, orgNm, due_at, cleared_at
FROM c LEFT JOIN o ON c.desertionNo = o.desertionNo
WHERE contains(processState, '보호중') AND due_at <= (SELECT max(received_at) FROM notice_updates)
  AND (cleared_at IS NULL OR cleared_at >= due_at)
"""

UNKNOWN_NOTICE_UPDATES_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL})
SELECT e.* FROM ({EVENTS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.desertionNo = e.desertionNo)
"""

HOLIDAY_WINDOW_INTAKE_SQL = f"""
WITH d AS ({DAILY_INTAKE_CALENDAR_SQL}),
h AS (SELECT day, coalesce(holiday_name, '') AS name FROM d WHERE is_holiday),
s AS (SELECT *, CASE WHEN coalesce(day - lag(day) OVER (PARTITION BY name ORDER BY day), 2) > 1
                     THEN 1 ELSE 0 END AS new FROM h),
r AS (SELECT *, sum(new) OVER (PARTITION BY name ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM s),
p AS (SELECT name AS holiday_name, min(day) AS first_day, max(day) AS last_day FROM r GROUP BY name, run),
w AS (SELECT weekday, avg(n_found) AS m FROM d WHERE NOT is_holiday AND NOT is_vacation GROUP BY weekday),
x AS (SELECT p.*, d.day, d.n_found, w.m,
             CASE WHEN d.day < p.first_day THEN 'before' WHEN d.day > p.last_day THEN 'after' ELSE 'during' END AS ph
      FROM p JOIN d ON d.day BETWEEN p.first_day - 3 AND p.last_day + 3 LEFT JOIN w ON d.weekday = w.weekday),
g AS (SELECT holiday_name, first_day, last_day,
             count(*) FILTER (WHERE ph = 'during')::BIGINT AS n_days,
             coalesce(sum(n_found) FILTER (WHERE ph = 'before'), 0)::BIGINT AS finds_before,
             coalesce(sum(n_found) FILTER (WHERE ph = 'during'), 0)::BIGINT AS finds_during,
             coalesce(sum(n_found) FILTER (WHERE ph = 'after'), 0)::BIGINT AS finds_after,
             avg(m) FILTER (WHERE ph = 'during') AS baseline_per_day
      FROM x GROUP BY ALL)
SELECT holiday_name, first_day, last_day, n_days, finds_before, finds_during, finds_after,
       finds_during / n_days AS mean_during_per_day, baseline_per_day,
       (finds_during / n_days) / nullif(baseline_per_day, 0) AS ratio_to_baseline
FROM g
"""

SHELTER_OVERLOAD_DAYS_SQL = f"""
WITH l AS ({SHELTER_DAILY_LOAD_SQL}),
r AS (SELECT careRegNo, n_open, row_number() OVER (PARTITION BY careRegNo ORDER BY n_open) AS pos,
             count(*) OVER (PARTITION BY careRegNo) AS n FROM l),
m AS (SELECT careRegNo, max(n_open) FILTER (WHERE pos = ceil(0.5 * n)) AS median_open FROM r GROUP BY careRegNo)
SELECT l.careRegNo, l.day, l.n_open, m.median_open::BIGINT AS median_open, l.n_open / m.median_open AS ratio_to_median
FROM l JOIN m ON l.careRegNo = m.careRegNo
WHERE l.n_open > 2 * m.median_open
"""


# Changes of state that follow each other in a notice's history.
OUTCOME_TRANSITIONS_SQL = f"""
WITH h AS ({NOTICE_STATE_HISTORY_SQL}),
t AS (SELECT a.desertionNo, a.processState AS from_state, b.processState AS to_state,
             epoch_us(b.valid_from) - epoch_us(a.valid_from) AS us
      FROM h a JOIN h b ON a.desertionNo = b.desertionNo AND b.seq = a.seq + 1)
SELECT from_state, to_state, count(*) AS n_transitions, count(DISTINCT desertionNo) AS n_notices,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share_pct,
       avg(us) / 86400000000.0 AS mean_days
FROM t GROUP BY from_state, to_state
"""

# Every landed row of a run is a repeat, set aside or cleaned.
RECONCILE_LOADS_SQL = f"""
WITH first AS ({DEDUP_FIRST_NOTICES_SQL}), c AS ({CLEAN_NOTICES_SQL}),
kept AS (SELECT load_id, fetch_year, count(*) AS n,
                count(*) FILTER (WHERE EXISTS (SELECT 1 FROM c WHERE c.desertionNo IS NOT DISTINCT FROM first.desertionNo)) AS n_cleaned
         FROM first GROUP BY ALL)
SELECT r.load_id, r.fetch_year, count(*) AS n_landed, count(*) - coalesce(any_value(k.n), 0) AS n_repeated,
       coalesce(any_value(k.n - k.n_cleaned), 0) AS n_quarantined, coalesce(any_value(k.n_cleaned), 0) AS n_cleaned
FROM notice_raw r LEFT JOIN kept k USING (load_id, fetch_year) GROUP BY ALL
"""

# Outcome rates per authority before and after the delivered changes.
REFRESH_AFTER_UPDATES_SQL = over_clean(f"""
, m AS ({MERGE_NOTICE_UPDATES_SQL}),
b AS (SELECT c.orgNm, c.processState AS old, m.processState AS new
      FROM c JOIN m ON c.desertionNo IS NOT DISTINCT FROM m.desertionNo)
SELECT orgNm, count(*) AS total_cases, count(*) FILTER (WHERE old IS DISTINCT FROM new) AS n_changed,
       {rate("입양").replace("processState", "old")} AS adoption_before,
       {rate("입양").replace("processState", "new")} AS adoption_after,
       {rate("안락사").replace("processState", "old")} AS euthanasia_before,
       {rate("안락사").replace("processState", "new")} AS euthanasia_after
FROM b GROUP BY orgNm
""").replace("\n\n, m AS", ", m AS")

# Kaplan-Meier shares of animals still in care, per species.
CARE_SURVIVAL_CURVE_SQL = over_clean(f"""
, waiting AS ({OPEN_NOTICES_AS_OF_SQL}),
e AS (SELECT DISTINCT ON (update_id) * FROM notice_updates),
o AS (SELECT desertionNo, arg_min(changed_at, (changed_at, update_id)) AS at FROM e
      WHERE contains(processState, '종료') AND changed_at <= TIMESTAMP '2026-01-01' GROUP BY desertionNo),
t AS (SELECT c.upKindNm, CASE WHEN o.at IS NOT NULL THEN o.at::DATE - c.start_date ELSE w.days_open END AS day,
             o.at IS NOT NULL AS done
      FROM c LEFT JOIN o USING (desertionNo) LEFT JOIN waiting w ON w.desertionNo IS NOT DISTINCT FROM c.desertionNo
      WHERE o.at IS NOT NULL OR w.days_open IS NOT NULL),
d AS (SELECT upKindNm, day, count(*) AS n, count(*) FILTER (WHERE done) AS n_outcomes FROM t WHERE day >= 0 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY upKindNm ORDER BY day DESC) AS n_at_risk FROM d)
SELECT upKindNm, CAST(day AS INTEGER) AS day, CAST(n_at_risk AS BIGINT) AS n_at_risk, n_outcomes,
       product(1 - n_outcomes / n_at_risk) OVER (PARTITION BY upKindNm ORDER BY day) AS share_in_care
FROM r WHERE n_outcomes > 0
""").replace("\n\n, waiting AS", ", waiting AS")


_ADOPTED = "(processState LIKE '%입양%')"

# A word of the notes is a run of letters, marks and digits; each counts once in a notice.
NOTE_TERM_OUTCOMES_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL}),
t AS (SELECT {_ADOPTED}::INT AS a, (processState LIKE '%안락사%')::INT AS e,
             unnest(list_distinct(regexp_extract_all(specialMark, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS term FROM c)
SELECT term, count(*) AS n_rows, (sum(a) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS adoption_rate,
       (sum(e) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS euthanasia_rate,
       avg(a) / nullif((SELECT avg({_ADOPTED}::INT) FROM c), 0) AS adoption_lift
FROM t GROUP BY term
"""

_FACTORS_SQL = f"""
SELECT *, CASE WHEN kindNm LIKE '%믹스%' THEN 'Mixed' ELSE 'Purebred' END AS is_mixed,
       CASE WHEN calculated_age <= 2 THEN 'Baby(0-2)' WHEN calculated_age <= 7 THEN 'Adult(3-7)' ELSE 'Senior(8+)' END AS age_group
FROM ({CLEAN_NOTICES_SQL})
"""

AUTHORITY_ADOPTION_VS_EXPECTED_SQL = f"""
WITH c AS ({_FACTORS_SQL}),
s AS (SELECT *, avg({_ADOPTED}::INT) OVER (PARTITION BY upKindNm, is_mixed, age_group) AS share FROM c)
SELECT orgNm, count(*) AS total_cases, count(*) FILTER ({_ADOPTED}) AS adopted, sum(share) AS expected_adopted,
       count(*) FILTER ({_ADOPTED}) / nullif(sum(share), 0) AS adoption_index
FROM s GROUP BY orgNm
"""

OUTCOMES_BY_LEVEL_SQL = f"""
WITH c AS ({CLEAN_NOTICES_SQL}),
listed AS (SELECT orgNm AS name, arg_min(uprNm, org_cd) AS province FROM authorities GROUP BY orgNm),
named AS (SELECT *, CASE WHEN orgNm IN (SELECT name FROM listed) THEN orgNm
                         ELSE trim(regexp_replace(orgNm, '[\\s\\x{{00A0}}\\x{{3000}}]+', ' ', 'g')) END AS key FROM c),
placed AS (SELECT province AS uprNm, name AS orgNm, processState FROM named LEFT JOIN listed ON key = name),
levels AS (SELECT 'country' AS level, NULL AS uprNm, NULL AS orgNm, processState FROM placed
           UNION ALL SELECT 'province', uprNm, NULL, processState FROM placed
           UNION ALL SELECT 'authority', uprNm, orgNm, processState FROM placed)
SELECT level, uprNm, orgNm, count(*) AS total_cases,
       (count(*) FILTER (processState LIKE '%입양%') * 20000 + count(*)) // (2 * count(*)) / 100.0 AS adoption_rate,
       (count(*) FILTER (processState LIKE '%안락사%') * 20000 + count(*)) // (2 * count(*)) / 100.0 AS euthanasia_rate,
       (count(*) FILTER (processState LIKE '%반환%') * 20000 + count(*)) // (2 * count(*)) / 100.0 AS return_owner_rate,
       (count(*) FILTER (processState LIKE '%자연사%') * 20000 + count(*)) // (2 * count(*)) / 100.0 AS natural_death_rate
FROM levels GROUP BY level, uprNm, orgNm
"""
