"""Reference SQL (DuckDB dialect) stating what the financing and macro jobs return.

Each constant is a self-contained query over the source tables registered as
views under their own names.  The test suite runs them with DuckDB on the
same Parquet files and compares their rows with the Spark jobs.  They are
written for clarity, not speed.
"""

from __future__ import annotations

from vaxpanel.schemas import WEO_YEARS

LABEL_CASE = """CASE {c}
  WHEN 'Gavi low income' THEN 'Low Income'
  WHEN 'Gavi low-middle income' THEN 'MIC (GAVI eligible)'
  WHEN 'non-Gavi middle income' THEN 'MIC (GAVI ineligible)'
  WHEN 'High income' THEN 'High Income'
  WHEN 'AFRO' THEN 'African Region' WHEN 'AFR' THEN 'African Region'
  WHEN 'AMRO' THEN 'Americas Region' WHEN 'AMR' THEN 'Americas Region'
  WHEN 'EMRO' THEN 'Eastern Mediterranean Region' WHEN 'EMR' THEN 'Eastern Mediterranean Region'
  WHEN 'EURO' THEN 'European Region' WHEN 'EUR' THEN 'European Region'
  WHEN 'SEARO' THEN 'South-East Asian Region' WHEN 'SEAR' THEN 'South-East Asian Region'
  WHEN 'WPRO' THEN 'Western Pacific Region' WHEN 'WPR' THEN 'Western Pacific Region'
  ELSE {c} END"""


def lab(c: str) -> str:
    return LABEL_CASE.format(c=c)


def r3(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN round_even(({x}) * 1000, 0) / 1000 ELSE {x} END"


def r4(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN round_even(({x}) * 10000, 0) / 10000 ELSE {x} END"


def div(a: str, b: str, inf: str = "keep") -> str:
    on_zero = {"keep": f"CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END",
               "null": "NULL", "zero": "0.0"}[inf]
    q = f"({a}) / ({b})"
    if inf != "keep":
        q = f"CASE WHEN isinf({q}) THEN {on_zero} ELSE {q} END"
    return (f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 AND ({a}) = 0 THEN NULL "
            f"WHEN ({b}) = 0 THEN {on_zero} WHEN isnan({q}) THEN NULL ELSE {q} END)")


def comparator_sql(rows: str, first: int, last: int, grid: bool) -> str:
    """Comparator over a CTE text ``rows`` with columns country, region, GAVI, year, v, w.

    Means are summed in integer units of 10^-3 (``grid``) or 10^-9.
    """
    unit = 1000 if grid else 1000000000
    s = f"w * round_even(v * {unit}, 0)"
    unscale = f"/ {unit}"
    return f"""
WITH rows AS ({rows}),
le AS (
  SELECT 'region' AS level, region AS entity, year, v, w FROM rows WHERE region IS NOT NULL
  UNION ALL SELECT 'gavi', GAVI, year, v, w FROM rows WHERE GAVI IS NOT NULL
  UNION ALL SELECT 'country', country, year, v, w FROM rows WHERE country IS NOT NULL
),
agg AS (
  SELECT level, entity, year, SUM(CASE WHEN v IS NOT NULL THEN w END) AS n,
         SUM(CASE WHEN v IS NOT NULL THEN {s} END) AS s
  FROM le WHERE year IS NOT NULL GROUP BY level, entity, year
),
yrs AS (SELECT unnest(range({first}, {last + 1}))::INTEGER AS year),
cells AS (
  SELECT level, entity, year, n, s FROM agg WHERE level <> 'country' AND year BETWEEN {first} AND {last}
  UNION ALL
  SELECT 'country', e.entity, y.year, a.n, a.s
  FROM (SELECT DISTINCT entity FROM le WHERE level = 'country') e CROSS JOIN yrs y
  LEFT JOIN agg a ON a.level = 'country' AND a.entity = e.entity AND a.year = y.year
),
means AS (SELECT level, entity, year, CASE WHEN n > 0 THEN s / n {unscale} END AS m FROM cells)
SELECT level, entity, year::INTEGER AS year,
  CASE WHEN m IS NULL OR isnan(m) THEN NULL WHEN isinf(m) THEN m
       ELSE printf('%.2f', m)::DOUBLE + 0.0 END AS value
FROM means
"""


FACTS = f"""SELECT COUNTRY AS country_code, NAMEWORKEN AS country, {lab('WHOREGIONC')} AS region,
  {lab('GAVI_INCOME_STATUS')} AS GAVI, YEAR AS year, TYPE AS vaccine, VALUE_TRANSFORMED AS expenditure
FROM financing"""

INFANTS = """SELECT COUNTRY_FK AS country_code, YEAR AS year, VALUE AS infants FROM population
WHERE POP_SOURCE_FK = 'UNPD2022' AND GENDER_FK = 'BOTH' AND POP_TYPE_FK = 'SURVIVING_INFANT' AND YEAR > 2010"""

GOVERNMENT_SHARE_PAIRS = f"""
SELECT t.country_code, t.country, t.region, t.GAVI, t.year, t.expenditure AS expenditure_tev,
  g.expenditure AS expenditure_gev, {div('g.expenditure', 't.expenditure', 'zero')} AS ratio
FROM ({FACTS}) t JOIN ({FACTS}) g ON t.country_code = g.country_code AND t.year = g.year
WHERE t.vaccine = 'TEV' AND g.vaccine = 'GEV'"""

GOVERNMENT_SHARE_DETAIL_SQL = f"""
SELECT country_code, country, region, GAVI, year::INTEGER AS year, expenditure_tev, expenditure_gev,
  {r4('ratio')} * 100 AS share_pct,
  CASE WHEN ratio IS NULL THEN 0 WHEN ratio <= 0.2 THEN 1 WHEN ratio <= 0.4 THEN 2 WHEN ratio <= 0.6 THEN 3
       WHEN ratio <= 0.8 THEN 4 ELSE 5 END::INTEGER AS band
FROM ({GOVERNMENT_SHARE_PAIRS})"""

_FIN_SUS_ROWS = f"SELECT country, region, GAVI, year, share_pct AS v, 1 AS w FROM ({GOVERNMENT_SHARE_DETAIL_SQL})"

FIN_SUS_COMPARATOR_SQL = comparator_sql(_FIN_SUS_ROWS, 2018, 2023, grid=True)

FINANCING_ENTITY_DIMENSION_SQL = f"""
SELECT country_code, country, region, GAVI, COUNT(*) AS n_rows FROM ({FACTS})
GROUP BY country_code, country, region, GAVI"""

SURVIVING_INFANTS_SQL = INFANTS

SPEND_PER_INFANT_DETAIL_SQL = f"""
SELECT f.country_code, f.country, f.region, f.GAVI, f.year::INTEGER AS year, f.vaccine, f.expenditure, i.infants,
  {r3(div('f.expenditure', 'i.infants', 'keep'))} AS expenditure_per_infant
FROM ({FACTS}) f LEFT JOIN ({INFANTS}) i ON f.country_code = i.country_code AND f.year = i.year
WHERE f.vaccine IN ('TEV', 'TERI')"""

_SPEND_BY_NAME = f"""
SELECT country, year,
  SUM(CASE WHEN vaccine = 'TEV' THEN round_even(expenditure_per_infant * 1000, 0) END)
    / COUNT(CASE WHEN vaccine = 'TEV' THEN expenditure_per_infant END) / 1000 AS TEV,
  SUM(CASE WHEN vaccine = 'TERI' THEN round_even(expenditure_per_infant * 1000, 0) END)
    / COUNT(CASE WHEN vaccine = 'TERI' THEN expenditure_per_infant END) / 1000 AS TERI
FROM ({SPEND_PER_INFANT_DETAIL_SQL}) WHERE country IS NOT NULL AND expenditure_per_infant IS NOT NULL
GROUP BY country, year"""

_VACCINE_SPENT_ROWS = (
    f"""
SELECT d.country, d.region, d.GAVI, p.year, p.TEV AS v, 1 AS w
FROM ({_SPEND_BY_NAME}) p
JOIN (SELECT DISTINCT country_code, country, region, GAVI FROM ({FACTS})
      WHERE vaccine IN ('TEV', 'TERI') AND country IS NOT NULL) d ON d.country = p.country
LEFT JOIN gni_current gc ON gc.country_code = d.country_code AND gc.year = p.year
LEFT JOIN gni_constant gk ON gk.country_code = d.country_code AND gk.year = p.year
WHERE p.TEV IS DISTINCT FROM 0 AND p.TERI IS DISTINCT FROM 0""")

VACCINE_SPENT_COMPARATOR_SQL = comparator_sql(_VACCINE_SPENT_ROWS, 2018, 2023, grid=False)

_PROTECTION_ROWS = f"""
SELECT f.country_code, f.country, f.region, f.GAVI, f.year, {r3('p.BOP')} AS BOP,
  COUNT(*) OVER (PARTITION BY f.country, f.year) AS n_group
FROM ({FACTS}) f LEFT JOIN protection p ON p.NAME = f.country AND p.YEAR = f.year
WHERE f.country IS NOT NULL"""

_BOP_ROWS = f"SELECT country, region, GAVI, year, BOP AS v, 1 AS w FROM ({_PROTECTION_ROWS}) WHERE n_group > 1"

BOP_COMPARATOR_SQL = comparator_sql(_BOP_ROWS, 2018, 2023, grid=True)

COUNTRY_YEAR_GROUP_SIZES_SQL = f"""
SELECT country, year::INTEGER AS year, COUNT(*) AS n_rows, COUNT(*) > 1 AS kept, COUNT(BOP) AS n_bop
FROM ({_PROTECTION_ROWS}) GROUP BY country, year"""

FINANCING_WIDE_SQL = """
SELECT COUNTRY AS country_code, YEAR::INTEGER AS year,
  AVG(CASE WHEN TYPE = 'TEV' THEN VALUE_TRANSFORMED END) AS TEV,
  AVG(CASE WHEN TYPE = 'TERI' THEN VALUE_TRANSFORMED END) AS TERI,
  AVG(CASE WHEN TYPE = 'GEV' THEN VALUE_TRANSFORMED END) AS GEV,
  AVG(CASE WHEN TYPE = 'GERI' THEN VALUE_TRANSFORMED END) AS GERI,
  AVG(CASE WHEN TYPE = 'DEV' THEN VALUE_TRANSFORMED END) AS DEV,
  AVG(CASE WHEN TYPE = 'DERI' THEN VALUE_TRANSFORMED END) AS DERI,
  COUNT(*) AS n_rows
FROM financing WHERE COUNTRY IS NOT NULL AND YEAR IS NOT NULL
GROUP BY COUNTRY, YEAR
HAVING COUNT(CASE WHEN TYPE IN ('TEV', 'TERI', 'GEV', 'GERI', 'DEV', 'DERI') THEN VALUE_TRANSFORMED END) > 0"""

HEALTH_INDICATORS_WIDE_SQL = "SELECT country_code, year::INTEGER AS year, " + ", ".join(
    f"COALESCE(AVG(CASE WHEN INDCODE = '{c}' THEN v END), 0.0) AS {c}"
    for c in ["LP", "NGDPD", "CHE_USD", "PHC_USD", "GGHED_USD", "EXT_USD", "GGHED_GGE"]
) + f""" FROM (SELECT COUNTRY AS country_code, YEAR AS year, INDCODE, {r3('VALUE')} AS v FROM health_finance
  WHERE INDCODE IN ('LP', 'NGDPD', 'CHE_USD', 'PHC_USD', 'GGHED_USD', 'EXT_USD', 'GGHED_GGE') AND VALUE IS NOT NULL)
GROUP BY country_code, year"""

ZERO_DOSE_SQL = """
SELECT COUNTRY AS country_code, YEAR::INTEGER AS year, TARGETNUMBER, PERCENTAGE AS DTPCV1,
  round_even(((100 - PERCENTAGE) / 100) * TARGETNUMBER, 0) AS zerodose
FROM coverage WHERE YEAR = 2022 AND VACCINECODE = 'DTPCV1' AND COVERAGE_CATEGORY = 'WUENIC'"""

_MISSING = "('n/a', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A', '')"


def parse_cell_sql(c: str) -> str:
    d = f"replace({c}, ',', '')"
    return (f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN NULL WHEN {c} = '--' THEN 0.0 "
            f"WHEN regexp_full_match({d}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({d} AS DOUBLE) END")


def _weo_long(first: int, last: int) -> str:
    cols = ", ".join(f"y{y}" for y in range(first, last + 1))
    return f"""
SELECT iso AS country_code, weo_subject_code AS subject, CAST(substr(ycol, 2) AS INTEGER) AS year, cell,
  estimates_start_after AS cut_text
FROM (SELECT * FROM weo_release WHERE iso IS NOT NULL AND iso <> '')
  UNPIVOT INCLUDE NULLS (cell FOR ycol IN ({cols}))"""


WEO_CELLS_LONG_SQL = f"""
WITH l AS ({_weo_long(2011, 2029)}),
p AS (SELECT *, {parse_cell_sql('cell')} AS value, {parse_cell_sql('cut_text')} AS cut FROM l)
SELECT country_code, subject, year, value,
  CASE WHEN cut IS NOT NULL AND cut = floor(cut) THEN cut::INTEGER END AS cutoff,
  COALESCE(year > CASE WHEN cut = floor(cut) THEN cut::INTEGER END, false) AS is_estimate
FROM p"""

SUBJECTS = ["GGX_NGDP", "GGXONLB_NGDP", "GGXCNL_NGDP", "NGDPRPC", "NGDPPC", "NGDPDPC", "NGDP_D", "NGDP_RPCH", "PCPIPCH"]

WEO_MACRO_PANEL_SQL = "SELECT country_code, year, " + ", ".join(
    f"AVG(CASE WHEN subject = '{s}' THEN value END) AS {s}" for s in SUBJECTS
) + f" FROM ({WEO_CELLS_LONG_SQL}) WHERE value IS NOT NULL AND subject IN ({', '.join(repr(s) for s in SUBJECTS)}) GROUP BY country_code, year"

WEO_CELL_QUALITY_SQL = f"""
WITH l AS ({_weo_long(1980, 2029)}),
c AS (SELECT subject, year, CASE WHEN cell IS NULL OR cell IN {_MISSING} THEN 'missing' WHEN cell = '--' THEN 'zero'
  WHEN regexp_full_match(replace(cell, ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'number'
  ELSE 'junk' END AS k FROM l)
SELECT subject, year, COUNT(*) FILTER (WHERE k = 'number') AS n_number,
  COUNT(*) FILTER (WHERE k = 'zero') AS n_zero_token, COUNT(*) FILTER (WHERE k = 'missing') AS n_missing_token,
  COUNT(*) FILTER (WHERE k = 'junk') AS n_junk
FROM c GROUP BY subject, year"""

PRIMARY_SPEND_SQL = f"""
SELECT country_code, year, GGX_NGDP - (GGXONLB_NGDP - GGXCNL_NGDP) AS primary_spend_pct_gdp,
  ((GGX_NGDP - (GGXONLB_NGDP - GGXCNL_NGDP)) / 100) * NGDPRPC AS real_per_head,
  ((GGX_NGDP - (GGXONLB_NGDP - GGXCNL_NGDP)) / 100) * NGDPPC AS nominal_per_head
FROM ({WEO_MACRO_PANEL_SQL})"""

REAL_SPEND_INDEX_SQL = f"""
WITH p AS (SELECT * FROM ({PRIMARY_SPEND_SQL}) WHERE year >= 2023),
b AS (SELECT *, first(real_per_head ORDER BY year) OVER (PARTITION BY country_code) AS base FROM p)
SELECT country_code, year, 100 * {div('real_per_head', 'base', 'keep')} AS GGX_MinusInterestPayments_LCU_index FROM b"""


def _usd_sql(fill_next: bool) -> str:
    def anchor(expr: str, name: str) -> str:
        own = f"SELECT country_code, MAX(CASE WHEN year = 2024 THEN {expr} END) AS a FROM panel GROUP BY country_code"
        if not fill_next:
            return f"{name} AS ({own})"
        return (f"{name} AS (SELECT o.country_code, (SELECT d.a FROM ({own}) d WHERE d.country_code >= o.country_code "
                f"AND d.a IS NOT NULL ORDER BY d.country_code LIMIT 1) AS a FROM ({own}) o)")
    return f"""
WITH panel AS ({WEO_MACRO_PANEL_SQL}),
ps AS ({PRIMARY_SPEND_SQL}),
{anchor('NGDP_D', 'dfl')},
{anchor(div('NGDPDPC', 'NGDPPC', 'keep'), 'fx')}
SELECT p.country_code, p.year, d.a AS anchor_deflator, {div('d.a', 'p.NGDP_D', 'keep')} AS rebase_coefficient,
  s.nominal_per_head * {div('d.a', 'p.NGDP_D', 'keep')} AS rebased_per_head,
  s.nominal_per_head * {div('d.a', 'p.NGDP_D', 'keep')} * x.a AS usd
FROM panel p LEFT JOIN dfl d USING (country_code) LEFT JOIN fx x USING (country_code)
LEFT JOIN ps s ON s.country_code = p.country_code AND s.year = p.year"""


REBASE_DEFLATOR_SQL = ("SELECT country_code, year, anchor_deflator, rebase_coefficient, rebased_per_head FROM ("
                       + _usd_sql(True) + ")")
CONSTANT_USD_PER_CAPITA_SQL = ("SELECT country_code, year, usd AS GGX_MinusInterestPayments_ConstantUSD_percapita_rebased"
                               " FROM (" + _usd_sql(True) + ")")
CONSTANT_USD_PER_CAPITA_IN_COUNTRY_SQL = ("SELECT country_code, year, usd AS usd_per_capita_2024 FROM ("
                                          + _usd_sql(False) + ")")

FISCAL_INDICATORS_SQL = f"""
SELECT COALESCE(a.country_code, z.country_code) AS country_code, COALESCE(a.year, z.year)::INTEGER AS year,
  a.GGX_MinusInterestPayments_LCU_index, a.GGX_MinusInterestPayments_ConstantUSD_percapita_rebased,
  z.TARGETNUMBER, z.DTPCV1, z.zerodose
FROM (SELECT COALESCE(i.country_code, u.country_code) AS country_code, COALESCE(i.year, u.year) AS year,
        i.GGX_MinusInterestPayments_LCU_index, u.GGX_MinusInterestPayments_ConstantUSD_percapita_rebased
      FROM ({REAL_SPEND_INDEX_SQL}) i FULL JOIN ({CONSTANT_USD_PER_CAPITA_SQL}) u
      ON i.country_code = u.country_code AND i.year = u.year) a
FULL JOIN ({ZERO_DOSE_SQL}) z ON a.country_code = z.country_code AND a.year = z.year"""

_ENTITY_INDICATORS = f"""
SELECT t.country_code, t.country, {lab('t.region')} AS region, {lab('t.GAVI')} AS GAVI, i.year,
  {r3('i.GGX_MinusInterestPayments_ConstantUSD_percapita_rebased')} AS USD,
  {r3('i.GGX_MinusInterestPayments_LCU_index')} AS LCU
FROM (SELECT DISTINCT COUNTRY AS country_code, NAMEWORKEN AS country, WHOREGIONC AS region,
        GAVI_INCOME_STATUS AS GAVI FROM financing) t
LEFT JOIN ({FISCAL_INDICATORS_SQL}) i ON i.country_code = t.country_code"""

_USD_ROWS = f"SELECT country, region, GAVI, year, USD AS v, 1 AS w FROM ({_ENTITY_INDICATORS})"

USD_COMPARATOR_SQL = comparator_sql(_USD_ROWS, 2023, 2029, grid=True)

FISCAL_BAND_SQL = f"""
SELECT country_code, country, region, GAVI, year::INTEGER AS year, LCU,
  CASE WHEN LCU IS NULL THEN 0 WHEN LCU <= 95 THEN 1 WHEN LCU <= 105 THEN 3 ELSE 5 END::INTEGER AS band
FROM ({_ENTITY_INDICATORS})"""

FISCAL_BAND_DISTRIBUTION_SQL = f"""
SELECT region, year, band, COUNT(*) AS n_rows FROM ({FISCAL_BAND_SQL})
WHERE year BETWEEN 2023 AND 2029 AND region IS NOT NULL GROUP BY region, year, band"""

_HEALTH_FAN = f"""
SELECT f.country_code, f.country, f.region, f.GAVI, f.year, f.vaccine, {r3('f.expenditure')} AS expenditure,
  h.INDCODE AS code, {r3('h.VALUE')} AS value
FROM ({FACTS}) f
LEFT JOIN ({INFANTS}) i ON i.country_code = f.country_code AND i.year = f.year
LEFT JOIN (SELECT * FROM health_finance WHERE INDCODE IN ('LP', 'NGDPD', 'CHE_USD', 'PHC_USD', 'GGHED_USD',
  'EXT_USD', 'GGHED_GGE')) h ON h.COUNTRY = f.country_code AND h.YEAR = f.year
WHERE f.vaccine IN ('TERI', 'TEV', 'GERI', 'GEV')"""

_GGHED_GGE_ROWS = (
    f"""
WITH fan AS ({_HEALTH_FAN}),
ind AS (SELECT country, year, COALESCE(AVG(CASE WHEN code = 'GGHED_GGE' THEN value END), 0.0) AS g
        FROM fan WHERE country IS NOT NULL GROUP BY country, year HAVING COUNT(value) > 0),
ex AS (SELECT DISTINCT country, year FROM fan WHERE country IS NOT NULL AND expenditure IS NOT NULL),
q AS (SELECT ind.country, ind.year, {r3('ind.g')} AS g FROM ind JOIN ex USING (country, year)),
d AS (SELECT DISTINCT q.country, f.country_code, f.region, f.GAVI, q.year, q.g
      FROM q JOIN fan f ON f.country = q.country AND f.year = q.year)
SELECT country, region, GAVI, year, g AS v, 1 AS w FROM d""")

GGHED_GGE_COMPARATOR_SQL = comparator_sql(_GGHED_GGE_ROWS, 2018, 2021, grid=True)

_LATEST_ORDER = ("UPDATED_AT DESC, VALUE_TRANSFORMED DESC NULLS LAST, NAMEWORKEN ASC NULLS LAST, "
                 "WHOREGIONC ASC NULLS LAST, GAVI_INCOME_STATUS ASC NULLS LAST")


def latest_sql(where: str = "TRUE") -> str:
    return f"""
SELECT COUNTRY, YEAR, TYPE, NAMEWORKEN, WHOREGIONC, GAVI_INCOME_STATUS, VALUE_TRANSFORMED, UPDATED_AT, n_versions
FROM (SELECT *, COUNT(*) OVER (PARTITION BY COUNTRY, YEAR, TYPE) AS n_versions,
        ROW_NUMBER() OVER (PARTITION BY COUNTRY, YEAR, TYPE ORDER BY {_LATEST_ORDER}) AS rn
      FROM financing WHERE {where})
WHERE rn = 1"""


FINANCING_LATEST_REVISION_SQL = latest_sql()
FINANCING_SNAPSHOT_AS_OF_SQL = latest_sql("UPDATED_AT <= TIMESTAMPTZ '2022-01-01 00:00:00+00'")

FINANCING_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM financing),
v AS (SELECT *, ROW_NUMBER() OVER w AS version, LAG(VALUE_TRANSFORMED) OVER w AS previous_value FROM d
      WINDOW w AS (PARTITION BY COUNTRY, YEAR, TYPE ORDER BY UPDATED_AT ASC, VALUE_TRANSFORMED ASC NULLS FIRST,
                   NAMEWORKEN DESC NULLS FIRST, WHOREGIONC DESC NULLS FIRST, GAVI_INCOME_STATUS DESC NULLS FIRST))
SELECT COUNTRY, YEAR, TYPE, version::INTEGER AS version, UPDATED_AT, VALUE_TRANSFORMED AS value, previous_value,
  (version = 1 OR VALUE_TRANSFORMED IS DISTINCT FROM previous_value) AS changed
FROM v"""

FINANCING_LATE_ROWS_SQL = """
SELECT COUNTRY, NAMEWORKEN, WHOREGIONC, GAVI_INCOME_STATUS, YEAR, TYPE, VALUE_TRANSFORMED, UPDATED_AT,
  floor((epoch_us(UPDATED_AT) - epoch_us(make_timestamptz(YEAR + 1, 1, 1, 0, 0, 0.0, 'UTC'))) / 86400000000)::INTEGER
    AS days_late
FROM financing WHERE UPDATED_AT >= make_timestamptz(YEAR + 2, 1, 1, 0, 0, 0.0, 'UTC')"""

INCOME_GROUP_HISTORY_SQL = f"""
WITH c AS (SELECT COUNTRY, YEAR, GAVI_INCOME_STATUS AS label, COUNT(*) AS n FROM financing
           WHERE GAVI_INCOME_STATUS IS NOT NULL GROUP BY ALL),
l AS (SELECT COUNTRY, YEAR, label FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY COUNTRY, YEAR
        ORDER BY n DESC, label ASC) AS rn FROM c) WHERE rn = 1),
r AS (SELECT *, SUM(CASE WHEN prev IS NOT DISTINCT FROM label THEN 0 ELSE 1 END)
        OVER (PARTITION BY COUNTRY ORDER BY YEAR ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM (SELECT *, LAG(label) OVER (PARTITION BY COUNTRY ORDER BY YEAR) AS prev FROM l))
SELECT COUNTRY AS country_code, {lab('label')} AS gavi, MIN(YEAR)::INTEGER AS from_year, MAX(YEAR)::INTEGER AS to_year
FROM r GROUP BY COUNTRY, run, label"""

REVISION_HEAVY_HITTERS_SQL = """
WITH k AS (SELECT COUNTRY, COUNT(DISTINCT VALUE_TRANSFORMED) + MAX(CASE WHEN VALUE_TRANSFORMED IS NULL THEN 1 ELSE 0 END)
             AS nv, COUNT(*) AS n FROM financing GROUP BY COUNTRY, YEAR, TYPE),
c AS (SELECT COUNTRY AS country_code, COUNT(*) FILTER (WHERE nv >= 2) AS n_revised_keys, SUM(n) AS n_rows
      FROM k GROUP BY COUNTRY)
SELECT country_code, n_revised_keys, n_rows FROM (
  SELECT *, RANK() OVER (ORDER BY n_revised_keys DESC) AS rk FROM c WHERE n_revised_keys > 0) WHERE rk <= 10"""

YEAR_OVER_YEAR_SPEND_CHANGE_SQL = f"""
WITH v AS (SELECT COUNTRY AS country_code, YEAR AS year, VALUE_TRANSFORMED AS value
           FROM ({latest_sql("TYPE = 'TEV'")}) WHERE VALUE_TRANSFORMED IS NOT NULL),
p AS (SELECT *, LAG(year) OVER w AS previous_year, LAG(value) OVER w AS pv FROM v
      WINDOW w AS (PARTITION BY country_code ORDER BY year))
SELECT country_code, year, value, previous_year, value - pv AS change,
  CASE WHEN pv <> 0 THEN 100 * (value - pv) / pv END AS pct_change FROM p"""

SPEND_PER_INFANT_DRIVERS_SQL = f"""
WITH v AS (SELECT t.COUNTRY AS country_code, t.YEAR AS year, t.VALUE_TRANSFORMED AS s, i.n
           FROM ({latest_sql("TYPE = 'TEV'")}) t
           JOIN (SELECT country_code, year, AVG(infants) AS n FROM ({INFANTS})
                 WHERE isfinite(infants) AND infants > 0 GROUP BY country_code, year) i
             ON i.country_code = t.COUNTRY AND i.year = t.YEAR
           WHERE isfinite(t.VALUE_TRANSFORMED)),
p AS (SELECT *, LAG(year) OVER w AS py, LAG(s) OVER w AS ps, LAG(n) OVER w AS pn FROM v
      WINDOW w AS (PARTITION BY country_code ORDER BY year))
SELECT country_code, year::INTEGER AS year, py::INTEGER AS previous_year, s / n AS per_infant, s / n - ps / pn AS change,
  (s - ps) * (1 / n + 1 / pn) / 2 AS from_spending, (1 / n - 1 / pn) * (s + ps) / 2 AS from_infants
FROM p WHERE py IS NOT NULL"""

FIN_SUS_RATIO_OF_SUMS_SQL = f"""
WITH l AS ({latest_sql("TYPE IN ('TEV', 'GEV') AND YEAR BETWEEN 2018 AND 2023")}),
p AS (SELECT t.YEAR AS year, {lab('t.WHOREGIONC')} AS region, {lab('t.GAVI_INCOME_STATUS')} AS GAVI,
        t.VALUE_TRANSFORMED AS tev, g.VALUE_TRANSFORMED AS gev
      FROM l t JOIN l g ON t.COUNTRY = g.COUNTRY AND t.YEAR = g.YEAR AND t.TYPE = 'TEV' AND g.TYPE = 'GEV'
      WHERE t.VALUE_TRANSFORMED IS NOT NULL AND g.VALUE_TRANSFORMED IS NOT NULL),
e AS (SELECT 'region' AS level, region AS entity, year, tev, gev FROM p
      UNION ALL SELECT 'gavi', GAVI, year, tev, gev FROM p)
SELECT level, entity, year, CASE WHEN SUM(tev) <> 0 THEN 100 * SUM(gev) / SUM(tev) END AS share_pct,
  COUNT(*) AS n_countries FROM e WHERE entity IS NOT NULL GROUP BY level, entity, year"""

GNI_PANEL_SQL = """
WITH a AS (SELECT country_code, year, CASE WHEN COUNT(*) = 1 THEN MAX(current_gni_usd) END AS current_gni_usd,
             COUNT(*) > 1 AS ca FROM gni_current GROUP BY country_code, year),
b AS (SELECT country_code, year, CASE WHEN COUNT(*) = 1 THEN MAX(constant_gni_2015_usd) END AS constant_gni_2015_usd,
             COUNT(*) > 1 AS cb FROM gni_constant GROUP BY country_code, year)
SELECT COALESCE(a.country_code, b.country_code) AS country_code, COALESCE(a.year, b.year)::INTEGER AS year,
  a.current_gni_usd, b.constant_gni_2015_usd, COALESCE(ca, false) OR COALESCE(cb, false) AS conflict
FROM a FULL JOIN b ON a.country_code = b.country_code AND a.year = b.year"""

COVERAGE_ESTIMATE_VS_ADMIN_SQL = """
SELECT COUNTRY AS country_code, YEAR::INTEGER AS year, VACCINECODE AS vaccine, w AS wuenic, a AS admin, a - w AS gap,
  a > 100 AS admin_over_100
FROM (SELECT COUNTRY, YEAR, VACCINECODE, AVG(CASE WHEN COVERAGE_CATEGORY = 'WUENIC' THEN PERCENTAGE END) AS w,
        AVG(CASE WHEN COVERAGE_CATEGORY = 'ADMIN' THEN PERCENTAGE END) AS a FROM coverage GROUP BY ALL)
WHERE w IS NOT NULL AND a IS NOT NULL"""

COVERAGE_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM coverage WHERE PERCENTAGE IS NOT NULL),
m AS (SELECT COUNTRY, VACCINECODE, COVERAGE_CATEGORY, median(PERCENTAGE) AS med, COUNT(*) AS n FROM r GROUP BY ALL),
d AS (SELECT r.*, m.med, m.n, abs(r.PERCENTAGE - m.med) AS dev FROM r JOIN m USING (COUNTRY, VACCINECODE, COVERAGE_CATEGORY)),
a AS (SELECT COUNTRY, VACCINECODE, COVERAGE_CATEGORY, median(dev) AS mad FROM d GROUP BY ALL)
SELECT COUNTRY AS country_code, YEAR::INTEGER AS year, VACCINECODE AS vaccine, COVERAGE_CATEGORY AS category,
  PERCENTAGE AS percentage, med AS median, (PERCENTAGE - med) / mad AS score
FROM d JOIN a USING (COUNTRY, VACCINECODE, COVERAGE_CATEGORY)
WHERE n >= 3 AND mad > 0 AND dev > 3 * mad"""

NAME_CODE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT COUNTRY, NAMEWORKEN FROM financing WHERE COUNTRY IS NOT NULL AND NAMEWORKEN IS NOT NULL)
SELECT 'code' AS kind, COUNTRY AS value, list_sort(list(NAMEWORKEN)) AS others FROM p GROUP BY COUNTRY
  HAVING COUNT(*) > 1
UNION ALL
SELECT 'name', NAMEWORKEN, list_sort(list(COUNTRY)) FROM p GROUP BY NAMEWORKEN HAVING COUNT(*) > 1"""

INCOME_GROUP_CHANGES_SQL = """
WITH r AS (SELECT COUNTRY, YEAR, GAVI_INCOME_STATUS AS g FROM financing
           WHERE TYPE IN ('TEV', 'TERI') AND COUNTRY IS NOT NULL AND GAVI_INCOME_STATUS IS NOT NULL),
y AS (SELECT COUNTRY, YEAR, MIN(g) AS lo, MAX(g) AS hi FROM r GROUP BY ALL),
f AS (SELECT COUNTRY, arg_min(lo, YEAR) AS lo0, arg_min(hi, YEAR) AS hi0 FROM y GROUP BY COUNTRY),
c AS (SELECT y.COUNTRY, MIN(y.YEAR) AS first_year_changed FROM y JOIN f USING (COUNTRY)
      WHERE f.lo0 = f.hi0 AND (y.lo <> f.lo0 OR y.hi <> f.lo0) GROUP BY y.COUNTRY),
g AS (SELECT COUNTRY, list_sort(list(DISTINCT g)) AS groups FROM r GROUP BY COUNTRY)
SELECT g.COUNTRY AS country_code, groups, first_year_changed::INTEGER AS first_year_changed
FROM g LEFT JOIN c USING (COUNTRY) WHERE len(groups) > 1"""

MISSING_INFANT_DENOMINATORS_SQL = f"""
WITH k AS (SELECT DISTINCT COUNTRY AS country_code, YEAR AS year FROM financing
           WHERE TYPE IN ('TEV', 'TERI') AND YEAR BETWEEN 2018 AND 2023),
i AS (SELECT country_code, year, COUNT(*) AS n, COUNT(infants) AS nv, COUNT(*) FILTER (WHERE infants > 0) AS np,
        COUNT(*) FILTER (WHERE infants = 0) AS nz FROM ({INFANTS}) GROUP BY ALL),
r AS (SELECT k.country_code, k.year::INTEGER AS year,
        CASE WHEN i.n IS NULL THEN 'absent' WHEN i.nv = 0 THEN 'null' WHEN i.nz > 0 AND i.np = 0 THEN 'zero'
             WHEN i.nv > 1 THEN 'duplicate' END AS reason
      FROM k LEFT JOIN i USING (country_code, year))
SELECT * FROM r WHERE reason IS NOT NULL"""

ZERO_DOSE_BY_REGION_SQL = f"""
WITH z AS (SELECT country_code, AVG(zerodose) AS zerodose FROM ({ZERO_DOSE_SQL}) GROUP BY country_code),
f AS (SELECT * FROM ({FACTS}) WHERE year = 2022),
reg AS (SELECT country_code, region AS label FROM (SELECT country_code, region, ROW_NUMBER() OVER (
          PARTITION BY country_code ORDER BY COUNT(*) DESC, region) AS rn FROM f WHERE region IS NOT NULL
          GROUP BY country_code, region) WHERE rn = 1),
gav AS (SELECT country_code, GAVI AS label FROM (SELECT country_code, GAVI, ROW_NUMBER() OVER (
          PARTITION BY country_code ORDER BY COUNT(*) DESC, GAVI) AS rn FROM f WHERE GAVI IS NOT NULL
          GROUP BY country_code, GAVI) WHERE rn = 1)
SELECT 'region' AS level, label AS entity, SUM(zerodose) AS total, COUNT(*) AS n_countries
FROM z JOIN reg USING (country_code) GROUP BY label
UNION ALL
SELECT 'gavi', label, SUM(zerodose), COUNT(*) FROM z JOIN gav USING (country_code) GROUP BY label"""

APPROX_DISTINCT_REPORTING_COUNTRIES_SQL = """
SELECT TYPE, YEAR, COUNT(DISTINCT CASE WHEN VALUE_TRANSFORMED IS NOT NULL THEN COUNTRY END) AS n_countries,
  COUNT(*) AS n_rows FROM financing GROUP BY TYPE, YEAR"""

BOP_COMPARATOR_ENTITY_WEIGHTED_SQL = comparator_sql(f"""
SELECT country, region, GAVI, year, SUM(round_even(BOP * 1000, 0)) / COUNT(BOP) / 1000 AS v, 1 AS w
FROM ({_PROTECTION_ROWS}) WHERE n_group > 1
GROUP BY country, region, GAVI, year""", 2018, 2023, grid=False)

VACCINE_SPENT_COMPARATOR_YEARLY_DIMENSION_SQL = comparator_sql(f"""
SELECT d.country, d.region, d.GAVI, p.year, p.TEV AS v, 1 AS w
FROM ({_SPEND_BY_NAME}) p
JOIN (SELECT DISTINCT country_code, country, region, GAVI, year FROM ({FACTS})
      WHERE vaccine IN ('TEV', 'TERI') AND country IS NOT NULL) d ON d.country = p.country AND d.year = p.year
WHERE p.TEV IS DISTINCT FROM 0 AND p.TERI IS DISTINCT FROM 0""", 2018, 2023, grid=False)

GOVERNMENT_SHARE_TREND_SQL = f"""
WITH p AS (SELECT entity AS country, year, value FROM ({FIN_SUS_COMPARATOR_SQL})
           WHERE level = 'country' AND value IS NOT NULL)
SELECT country, COUNT(*)::INTEGER AS n_points, regr_slope(value, year) AS slope,
  regr_intercept(value, year) AS intercept FROM p GROUP BY country HAVING COUNT(*) >= 2"""

MACRO_GAP_INTERPOLATION_SQL = f"""
WITH v AS (SELECT country_code, subject, year, AVG(value) AS value FROM ({WEO_CELLS_LONG_SQL}) GROUP BY ALL),
k AS (SELECT *, MAX(CASE WHEN value IS NOT NULL THEN year END) OVER (PARTITION BY country_code, subject ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y0,
      MIN(CASE WHEN value IS NOT NULL THEN year END) OVER (PARTITION BY country_code, subject ORDER BY year
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS y1 FROM v),
j AS (SELECT k.*, a.value AS v0, b.value AS v1 FROM k
      LEFT JOIN v a ON a.country_code = k.country_code AND a.subject IS NOT DISTINCT FROM k.subject AND a.year = k.y0
      LEFT JOIN v b ON b.country_code = k.country_code AND b.subject IS NOT DISTINCT FROM k.subject AND b.year = k.y1)
SELECT country_code, subject, year,
  CASE WHEN value IS NULL AND y0 IS NOT NULL AND y1 IS NOT NULL THEN v0 + (v1 - v0) * (year - y0) / (y1 - y0)
       ELSE value END AS value,
  (value IS NULL AND y0 IS NOT NULL AND y1 IS NOT NULL) AS filled
FROM j"""

_COUNTED_PAGES = """
SELECT run_id, table_name, year, skip, arg_max(body, fetched_at) AS body
FROM api_pages WHERE status = 200 AND body IS NOT NULL GROUP BY run_id, table_name, year, skip"""

LAND_API_TABLES_SQL = f"""
WITH c AS (SELECT *, json_array_length(body, '$.value') AS n FROM ({_COUNTED_PAGES}))
SELECT table_name, year::INTEGER AS year, SUM(n)::BIGINT AS n_records, COUNT(*) FILTER (WHERE n > 0) AS n_pages,
  bool_or(COALESCE(n = 0, false)) AS complete
FROM c GROUP BY table_name, year HAVING SUM(n) > 0"""

API_EXTRACTION_AUDIT_SQL = f"""
WITH b AS (SELECT run_id, table_name, year, COUNT(*) AS n_requests,
             COUNT(*) FILTER (WHERE status <> 200 OR body IS NULL) AS n_failed,
             COALESCE(bool_or(status = 200 AND body IS NOT NULL AND json_array_length(body, '$.value') = 0), false)
               AS ended, MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
           FROM api_pages GROUP BY ALL),
r AS (SELECT run_id, table_name, year, COUNT(*) FILTER (WHERE n > 1) AS n_refetched
      FROM (SELECT run_id, table_name, year, skip, COUNT(*) AS n FROM api_pages GROUP BY ALL) GROUP BY ALL),
c AS (SELECT run_id, table_name, year, SUM(json_array_length(body, '$.value')) AS n_records
      FROM ({_COUNTED_PAGES}) GROUP BY ALL)
SELECT b.run_id, b.table_name, b.year, n_requests, n_failed, COALESCE(n_refetched, 0) AS n_refetched,
  COALESCE(n_records, 0)::BIGINT AS n_records, ended, first_fetch, last_fetch
FROM b LEFT JOIN r USING (run_id, table_name, year) LEFT JOIN c USING (run_id, table_name, year)"""

USD_COMPARATOR_IN_COUNTRY_FILL_SQL = comparator_sql(f"""
SELECT t.country, {lab('t.region')} AS region, {lab('t.GAVI')} AS GAVI, u.year, {r3('u.usd_per_capita_2024')} AS v, 1 AS w
FROM (SELECT DISTINCT COUNTRY AS country_code, NAMEWORKEN AS country, WHOREGIONC AS region,
        GAVI_INCOME_STATUS AS GAVI FROM financing) t
LEFT JOIN ({CONSTANT_USD_PER_CAPITA_IN_COUNTRY_SQL}) u ON u.country_code = t.country_code""", 2023, 2029, grid=True)

METRIC_COMPARATORS_SQL = f"""
SELECT 'vaccine_spent' AS metric, * FROM ({VACCINE_SPENT_COMPARATOR_SQL})
UNION ALL SELECT 'bop', * FROM ({BOP_COMPARATOR_SQL})
UNION ALL SELECT 'usd', * FROM ({USD_COMPARATOR_SQL})
UNION ALL SELECT 'gghed_gge', * FROM ({GGHED_GGE_COMPARATOR_SQL})
UNION ALL SELECT 'fin_sus', * FROM ({FIN_SUS_COMPARATOR_SQL})"""

PUBLISHED_COMPLETENESS_SQL = f"""
SELECT metric, level, year, COUNT(*) AS n_cells, COUNT(*) FILTER (WHERE value IS NULL) AS n_missing,
  COUNT(*) FILTER (WHERE isinf(value)) AS n_infinite
FROM ({METRIC_COMPARATORS_SQL}) GROUP BY metric, level, year"""

COUNTRY_METRIC_PANEL_SQL = f"""
SELECT entity AS country, year,
  MAX(CASE WHEN metric = 'vaccine_spent' THEN value END) AS vaccine_spent,
  MAX(CASE WHEN metric = 'bop' THEN value END) AS bop, MAX(CASE WHEN metric = 'usd' THEN value END) AS usd,
  MAX(CASE WHEN metric = 'gghed_gge' THEN value END) AS gghed_gge,
  MAX(CASE WHEN metric = 'fin_sus' THEN value END) AS fin_sus
FROM ({METRIC_COMPARATORS_SQL}) WHERE level = 'country' GROUP BY entity, year"""

SPEND_RANK_WITHIN_REGION_SQL = f"""
WITH v AS (SELECT entity AS country, year, value FROM ({VACCINE_SPENT_COMPARATOR_SQL})
           WHERE level = 'country' AND value IS NOT NULL),
r AS (SELECT DISTINCT country, region FROM ({FACTS})
      WHERE vaccine IN ('TEV', 'TERI') AND country IS NOT NULL AND region IS NOT NULL)
SELECT region, year, country, value, (RANK() OVER w)::INTEGER AS rank, (COUNT(*) OVER (PARTITION BY region, year))::INTEGER
  AS n_in_region
FROM v JOIN r USING (country) WINDOW w AS (PARTITION BY region, year ORDER BY value DESC)"""

_RELAXED = "lower(regexp_replace(trim(nfc_normalize({c})), '\\s+', ' ', 'g'))"

PROTECTION_NAME_MISMATCHES_SQL = f"""
WITH f AS (SELECT DISTINCT NAMEWORKEN AS fname FROM financing WHERE NAMEWORKEN IS NOT NULL),
p AS (SELECT NAME AS name, COUNT(*) AS n_rows FROM protection GROUP BY NAME),
u AS (SELECT * FROM p WHERE name NOT IN (SELECT fname FROM f)),
k AS (SELECT {_RELAXED.format(c='fname')} AS key, MIN(fname) AS relaxed_match FROM f GROUP BY key)
SELECT u.name, k.relaxed_match, u.n_rows FROM u LEFT JOIN k ON k.key = {_RELAXED.format(c='u.name')}"""

BOP_COMPARATOR_RELAXED_NAMES_SQL = comparator_sql(f"""
SELECT country, region, GAVI, year, BOP AS v, 1 AS w FROM (
  SELECT f.country, f.region, f.GAVI, f.year, {r3('p.BOP')} AS BOP,
    COUNT(*) OVER (PARTITION BY f.country, f.year) AS n_group
  FROM ({FACTS}) f LEFT JOIN protection p
    ON {_RELAXED.format(c='p.NAME')} = {_RELAXED.format(c='f.country')} AND p.YEAR = f.year
  WHERE f.country IS NOT NULL)
WHERE n_group > 1""", 2018, 2023, grid=True)

SOURCE_VALIDATION_SQL = """
WITH fin AS (SELECT * FROM financing),
rep AS (SELECT SUM(n - 1) AS n FROM (SELECT COUNT(*) AS n FROM financing GROUP BY COUNTRY, NAMEWORKEN, WHOREGIONC,
  GAVI_INCOME_STATUS, YEAR, TYPE, VALUE_TRANSFORMED, UPDATED_AT)),
c AS (
  SELECT 'financing' AS table_name, 'null_value' AS rule, COUNT(*) FILTER (WHERE VALUE_TRANSFORMED IS NULL) AS n_rows FROM fin
  UNION ALL SELECT 'financing', 'negative_value', COUNT(*) FILTER (WHERE VALUE_TRANSFORMED < 0) FROM fin
  UNION ALL SELECT 'financing', 'unknown_type', COUNT(*) FILTER (WHERE TYPE IS NULL OR TYPE NOT IN
    ('TEV', 'TERI', 'GEV', 'GERI', 'DEV', 'DERI')) FROM fin
  UNION ALL SELECT 'financing', 'unmapped_region', COUNT(*) FILTER (WHERE WHOREGIONC IS NULL OR WHOREGIONC NOT IN
    ('Gavi low income', 'Gavi low-middle income', 'non-Gavi middle income', 'High income', 'AFRO', 'AFR', 'AMRO',
     'AMR', 'EMRO', 'EMR', 'EURO', 'EUR', 'SEARO', 'SEAR', 'WPRO', 'WPR')) FROM fin
  UNION ALL SELECT 'financing', 'repeated_row', (SELECT COALESCE(n, 0) FROM rep)
  UNION ALL SELECT 'population', 'null_value', COUNT(*) FILTER (WHERE VALUE IS NULL) FROM population
  UNION ALL SELECT 'population', 'zero_value', COUNT(*) FILTER (WHERE VALUE = 0) FROM population
  UNION ALL SELECT 'health_finance', 'null_value', COUNT(*) FILTER (WHERE VALUE IS NULL) FROM health_finance
  UNION ALL SELECT 'health_finance', 'negative_value', COUNT(*) FILTER (WHERE VALUE < 0) FROM health_finance
  UNION ALL SELECT 'protection', 'null_value', COUNT(*) FILTER (WHERE BOP IS NULL) FROM protection
  UNION ALL SELECT 'protection', 'out_of_range', COUNT(*) FILTER (WHERE BOP < 0 OR BOP > 100) FROM protection
  UNION ALL SELECT 'coverage', 'null_value', COUNT(*) FILTER (WHERE PERCENTAGE IS NULL OR TARGETNUMBER IS NULL)
    FROM coverage
  UNION ALL SELECT 'coverage', 'over_100', COUNT(*) FILTER (WHERE PERCENTAGE > 100) FROM coverage),
t AS (SELECT 'financing' AS table_name, COUNT(*) AS n_total FROM financing
      UNION ALL SELECT 'population', COUNT(*) FROM population
      UNION ALL SELECT 'health_finance', COUNT(*) FROM health_finance
      UNION ALL SELECT 'protection', COUNT(*) FROM protection UNION ALL SELECT 'coverage', COUNT(*) FROM coverage)
SELECT table_name, rule, n_rows::BIGINT AS n_rows, n_total FROM c JOIN t USING (table_name)"""

FINANCING_ARRIVALS_BY_MONTH_SQL = """
SELECT date_trunc('month', timezone('UTC', UPDATED_AT))::DATE AS month, TYPE, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE UPDATED_AT >= make_timestamptz(YEAR + 2, 1, 1, 0, 0, 0.0, 'UTC')) AS n_late,
  COUNT(*) FILTER (WHERE VALUE_TRANSFORMED IS NULL) AS n_null, COUNT(*) FILTER (WHERE VALUE_TRANSFORMED = 0) AS n_zero
FROM financing GROUP BY ALL"""

LANDED_YEAR_FILES_UNION_SQL = """
SELECT COUNTRY, NAMEWORKEN, WHOREGIONC, GAVI_INCOME_STATUS, YEAR, TYPE,
  CASE WHEN YEAR % 2 = 0 THEN trunc(VALUE_TRANSFORMED) ELSE VALUE_TRANSFORMED END AS VALUE_TRANSFORMED,
  CASE WHEN YEAR % 2 = 0 THEN NULL ELSE UPDATED_AT END AS UPDATED_AT
FROM financing"""

_API_FINANCING = """
SELECT r.COUNTRY, r.NAMEWORKEN, r.WHOREGIONC, r.GAVI_INCOME_STATUS, r.YEAR, r.TYPE, r.VALUE_TRANSFORMED,
  c.fetched_at AS UPDATED_AT
FROM (SELECT run_id, table_name, year, skip, arg_max(body, fetched_at) AS body, MAX(fetched_at) AS fetched_at
      FROM api_pages WHERE status = 200 AND body IS NOT NULL AND table_name = 'MT_AD_IA2030_FINANCING'
      GROUP BY ALL) c,
  unnest(from_json(json_extract(c.body, '$.value'), '[{"COUNTRY": "VARCHAR", "NAMEWORKEN": "VARCHAR",
    "WHOREGIONC": "VARCHAR", "GAVI_INCOME_STATUS": "VARCHAR", "YEAR": "INTEGER", "TYPE": "VARCHAR",
    "VALUE_TRANSFORMED": "DOUBLE"}]')) AS u(r)"""

FINANCING_MERGE_API_BATCH_SQL = f"""
WITH c AS (SELECT *, 'table' AS source FROM financing UNION ALL SELECT *, 'api' FROM ({_API_FINANCING}))
SELECT COUNTRY, YEAR, TYPE, NAMEWORKEN, WHOREGIONC, GAVI_INCOME_STATUS, VALUE_TRANSFORMED, UPDATED_AT, source
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY COUNTRY, YEAR, TYPE ORDER BY UPDATED_AT DESC,
        (source = 'api') DESC, VALUE_TRANSFORMED DESC NULLS LAST, NAMEWORKEN ASC NULLS LAST,
        WHOREGIONC ASC NULLS LAST, GAVI_INCOME_STATUS ASC NULLS LAST) AS rn FROM c)
WHERE rn = 1"""

WEO_RELEASE_TEXT_READ_SQL = WEO_MACRO_PANEL_SQL
FINANCING_STREAM_LATEST_SQL = FINANCING_LATEST_REVISION_SQL
FIN_SUS_STREAMING_REFRESH_SQL = FIN_SUS_COMPARATOR_SQL

FIN_SUS_REVISION_IMPACT_SQL = f"""
WITH cur AS ({FIN_SUS_COMPARATOR_SQL}),
past AS ({FIN_SUS_COMPARATOR_SQL.replace("FROM financing", "FROM (SELECT * FROM financing WHERE UPDATED_AT <= TIMESTAMPTZ '2022-01-01 00:00:00+00')")})
SELECT COALESCE(t.level, n.level) AS level, COALESCE(t.entity, n.entity) AS entity, COALESCE(t.year, n.year) AS year,
  t.value AS value_then, n.value AS value_now, n.value - t.value AS change
FROM past t FULL JOIN cur n ON t.level = n.level AND t.entity = n.entity AND t.year = n.year"""

COVERAGE_TREND_BREAKS_SQL = """
WITH y AS (SELECT COUNTRY AS country_code, VACCINECODE AS vaccine, COVERAGE_CATEGORY AS category, YEAR AS year,
             AVG(PERCENTAGE) AS percentage FROM coverage WHERE PERCENTAGE IS NOT NULL GROUP BY ALL),
p AS (SELECT *, LAG(year) OVER w AS previous_year, LAG(percentage) OVER w AS previous_percentage FROM y
      WINDOW w AS (PARTITION BY country_code, vaccine, category ORDER BY year))
SELECT country_code, vaccine, category, year::INTEGER AS year, percentage, previous_year::INTEGER AS previous_year,
  previous_percentage, previous_percentage - percentage AS drop
FROM p WHERE previous_percentage - percentage > 10"""

RISK_OPPORTUNITY_SQL = f"""
WITH r AS (SELECT * FROM ({_PROTECTION_ROWS}) WHERE n_group > 1 AND year = 2024),
b AS (SELECT country, AVG(BOP) AS BOP FROM r GROUP BY country),
i AS (SELECT country_code, {r3('GGX_MinusInterestPayments_LCU_index')} AS LCU FROM ({REAL_SPEND_INDEX_SQL}) WHERE year = 2024)
SELECT d.country_code, d.country, d.region, d.GAVI, b.BOP, i.LCU
FROM (SELECT DISTINCT country_code, country, region, GAVI FROM r) d
JOIN b ON b.country = d.country LEFT JOIN i ON i.country_code = d.country_code"""

METRIC_CHANGE_COMPOSITION_SQL = f"""
WITH m AS (
  SELECT 'vaccine_spent' AS metric, country, region, GAVI, year, v FROM ({_VACCINE_SPENT_ROWS}) WHERE year BETWEEN 2018 AND 2023
  UNION ALL SELECT 'bop', country, region, GAVI, year, v FROM ({_BOP_ROWS}) WHERE year BETWEEN 2018 AND 2023
  UNION ALL SELECT 'usd', country, region, GAVI, year, v FROM ({_USD_ROWS}) WHERE year BETWEEN 2023 AND 2029
  UNION ALL SELECT 'gghed_gge', country, region, GAVI, year, v FROM ({_GGHED_GGE_ROWS}) WHERE year BETWEEN 2018 AND 2021
  UNION ALL SELECT 'fin_sus', country, region, GAVI, year, v FROM ({_FIN_SUS_ROWS}) WHERE year BETWEEN 2018 AND 2023),
k AS (SELECT * FROM m WHERE v IS NOT NULL AND isfinite(v) AND country IS NOT NULL),
le AS (SELECT metric, 'region' AS level, region AS entity, country, year, v FROM k WHERE region IS NOT NULL
       UNION ALL SELECT metric, 'gavi', GAVI, country, year, v FROM k WHERE GAVI IS NOT NULL),
c AS (SELECT DISTINCT metric, level, entity, country, year FROM le),
x AS (SELECT le.*, p.country IS NOT NULL AS was, n.country IS NOT NULL AS stays FROM le
      LEFT JOIN c p ON (p.metric, p.level, p.entity, p.country, p.year) = (le.metric, le.level, le.entity, le.country, le.year - 1)
      LEFT JOIN c n ON (n.metric, n.level, n.entity, n.country, n.year) = (le.metric, le.level, le.entity, le.country, le.year + 1)),
cur AS (SELECT metric, level, entity, year, AVG(v) AS value, AVG(v) FILTER (was) AS steady_value,
          COUNT(DISTINCT country) FILTER (was) AS n_steady, COUNT(DISTINCT country) FILTER (NOT was) AS n_entered
        FROM x GROUP BY metric, level, entity, year),
prev AS (SELECT metric, level, entity, year + 1 AS year, AVG(v) AS previous_value, AVG(v) FILTER (stays) AS steady_previous_value,
           COUNT(DISTINCT country) FILTER (NOT stays) AS n_left
         FROM x GROUP BY metric, level, entity, year + 1)
SELECT metric, level, entity, year::INTEGER AS year, value, previous_value, steady_value, steady_previous_value,
  n_steady, n_entered, n_left
FROM cur JOIN prev USING (metric, level, entity, year)"""


def _restored(table: str, entity: str, item: str, value: str) -> str:
    return f"""{table} AS (SELECT t.* REPLACE (CASE WHEN f.entity IS NOT NULL THEN f.old_value ELSE t.{value} END AS {value})
  FROM main.{table} t LEFT JOIN former f ON f.table_name = '{table}' AND f.entity = t.{entity} AND f.item = {item} AND f.year = t.YEAR)"""


_WEO_COLUMNS = [f"y{y}" for y in WEO_YEARS]

METRIC_REVISION_IMPACT_SQL = f"""
WITH cur AS (SELECT * FROM ({METRIC_COMPARATORS_SQL}) WHERE metric <> 'fin_sus'),
past AS (
  WITH former AS (SELECT * FROM replaced_values WHERE replaced_at > TIMESTAMPTZ '2022-01-01 00:00:00+00'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name, entity, item, year ORDER BY replaced_at, old_value NULLS FIRST) = 1),
  financing AS (SELECT * FROM main.financing WHERE UPDATED_AT <= TIMESTAMPTZ '2022-01-01 00:00:00+00'),
  {_restored('population', 'COUNTRY_FK',
             "CASE WHEN t.POP_SOURCE_FK = 'UNPD2022' AND t.GENDER_FK = 'BOTH' THEN t.POP_TYPE_FK END", 'VALUE')},
  {_restored('health_finance', 'COUNTRY', 't.INDCODE', 'VALUE')},
  {_restored('protection', 'NAME', "'BOP'", 'BOP')},
  cells AS (SELECT entity, item, {", ".join(f"BOOL_OR(year = {y[1:]}) AS has_{y}, MAX(old_value) FILTER (year = {y[1:]}) AS {y}" for y in _WEO_COLUMNS)}
    FROM former WHERE table_name = 'weo_release' GROUP BY entity, item),
  weo_release AS (SELECT t.* REPLACE ({", ".join(f"CASE WHEN c.has_{y} THEN c.{y}::VARCHAR ELSE t.{y} END AS {y}" for y in _WEO_COLUMNS)})
    FROM main.weo_release t LEFT JOIN cells c ON c.entity = t.iso AND c.item = t.weo_subject_code)
  SELECT * FROM ({METRIC_COMPARATORS_SQL}) WHERE metric <> 'fin_sus')
SELECT metric, level, entity, year, past.value AS before, cur.value AS after,
  CASE WHEN isinf(past.value) AND isinf(cur.value) THEN NULL ELSE cur.value - past.value END AS change
FROM past FULL JOIN cur USING (metric, level, entity, year)"""

VACCINE_SPEND_AND_INCOME_SQL = f"""
SELECT d.country_code, d.country, d.region, d.GAVI, p.year::INTEGER AS year, p.TEV, p.TERI, gc.current_gni_usd,
  gk.constant_gni_2015_usd
FROM ({_SPEND_BY_NAME}) p
JOIN (SELECT DISTINCT country_code, country, region, GAVI FROM ({FACTS})
      WHERE vaccine IN ('TEV', 'TERI') AND country IS NOT NULL) d ON d.country = p.country
LEFT JOIN gni_current gc ON gc.country_code = d.country_code AND gc.year = p.year
LEFT JOIN gni_constant gk ON gk.country_code = d.country_code AND gk.year = p.year
WHERE p.TEV IS DISTINCT FROM 0 AND p.TERI IS DISTINCT FROM 0"""

MACRO_RELEASE_REVISIONS_SQL = f"""
WITH p AS (SELECT entity, item, year, old_value AS previous FROM replaced_values
           WHERE table_name = 'weo_release' AND year BETWEEN 2011 AND 2029
           QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, item, year ORDER BY replaced_at DESC) = 1),
c AS (SELECT DISTINCT country_code, subject, year, value, is_estimate FROM ({WEO_CELLS_LONG_SQL}))
SELECT entity AS country_code, item AS subject, p.year, previous, value AS current, value - previous AS change,
  CASE WHEN previous IS NULL THEN 'added' WHEN value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind, is_estimate
FROM p LEFT JOIN c ON c.country_code = entity AND c.subject = item AND c.year = p.year
WHERE previous IS DISTINCT FROM value"""


def _impact_sql(api_table: str, table: str, key: dict[str, str], values: list[str]) -> str:
    columns = {**key, **dict.fromkeys(values, "DOUBLE")}
    layout = ", ".join(f'"{name}": "{kind}"' for name, kind in columns.items())
    keys, one_value = ", ".join(key), "struct_pack(" + ", ".join(f"{v} := {v}" for v in values) + ")"

    def sets(rows: str) -> str:
        return (f"SELECT {keys}, list_sort(list(DISTINCT {one_value})) AS held FROM {rows} WHERE "
                + " AND ".join(f"{k} IS NOT NULL" for k in key) + f" GROUP BY {keys}")

    records = f"""(SELECT r.* FROM ({_COUNTED_PAGES}) c, unnest(from_json(json_extract(c.body, '$.value'), '[{{{layout}}}]')) AS u(r)
        WHERE table_name = '{api_table}')"""
    return f"""SELECT '{api_table}' AS table_name, YEAR::INTEGER AS year, COUNT(*) FILTER (WHERE s.held IS NULL) AS n_added,
  COUNT(*) FILTER (WHERE n.held <> s.held) AS n_changed, COUNT(*) FILTER (WHERE n.held = s.held) AS n_same,
  COUNT(*) FILTER (WHERE n.held IS NULL) AS n_dropped
FROM ({sets(records)}) n FULL JOIN ({sets(table)}) s USING ({keys}) GROUP BY YEAR HAVING COUNT(n.held) > 0"""


EXTRACTION_IMPACT_SQL = " UNION ALL ".join([
    _impact_sql("MT_AD_IA2030_FINANCING", f"({FINANCING_LATEST_REVISION_SQL})",
                {"COUNTRY": "VARCHAR", "YEAR": "INTEGER", "TYPE": "VARCHAR"}, ["VALUE_TRANSFORMED"]),
    _impact_sql("REF_POPULATIONS", "population", {"COUNTRY_FK": "VARCHAR", "YEAR": "INTEGER", "POP_SOURCE_FK": "VARCHAR",
                                                  "GENDER_FK": "VARCHAR", "POP_TYPE_FK": "VARCHAR"}, ["VALUE"]),
    _impact_sql("REF_FINANCING", "health_finance", {"COUNTRY": "VARCHAR", "YEAR": "INTEGER", "INDCODE": "VARCHAR"}, ["VALUE"]),
    _impact_sql("V_AD_COV_BOP_LONG", "protection", {"NAME": "VARCHAR", "YEAR": "INTEGER"}, ["BOP"]),
    _impact_sql("AD_COVERAGES", "coverage", {"COUNTRY": "VARCHAR", "YEAR": "INTEGER", "VACCINECODE": "VARCHAR",
                                             "COVERAGE_CATEGORY": "VARCHAR"}, ["PERCENTAGE", "TARGETNUMBER"])])

SQL = {
    "vaccine_spend_and_income": VACCINE_SPEND_AND_INCOME_SQL,
    "macro_release_revisions": MACRO_RELEASE_REVISIONS_SQL,
    "extraction_impact": EXTRACTION_IMPACT_SQL,
    "risk_opportunity": RISK_OPPORTUNITY_SQL,
    "metric_change_composition": METRIC_CHANGE_COMPOSITION_SQL,
    "metric_revision_impact": METRIC_REVISION_IMPACT_SQL,
    "coverage_trend_breaks": COVERAGE_TREND_BREAKS_SQL,
    "fin_sus_revision_impact": FIN_SUS_REVISION_IMPACT_SQL,
    "weo_release_text_read": WEO_RELEASE_TEXT_READ_SQL,
    "financing_stream_latest": FINANCING_STREAM_LATEST_SQL,
    "fin_sus_streaming_refresh": FIN_SUS_STREAMING_REFRESH_SQL,
    "financing_arrivals_by_month": FINANCING_ARRIVALS_BY_MONTH_SQL,
    "usd_comparator_in_country_fill": USD_COMPARATOR_IN_COUNTRY_FILL_SQL,
    "published_completeness": PUBLISHED_COMPLETENESS_SQL,
    "country_metric_panel": COUNTRY_METRIC_PANEL_SQL,
    "spend_rank_within_region": SPEND_RANK_WITHIN_REGION_SQL,
    "protection_name_mismatches": PROTECTION_NAME_MISMATCHES_SQL,
    "bop_comparator_relaxed_names": BOP_COMPARATOR_RELAXED_NAMES_SQL,
    "source_validation": SOURCE_VALIDATION_SQL,
    "financing_merge_api_batch": FINANCING_MERGE_API_BATCH_SQL,
    "gni_panel": GNI_PANEL_SQL,
    "coverage_estimate_vs_admin": COVERAGE_ESTIMATE_VS_ADMIN_SQL,
    "coverage_outliers": COVERAGE_OUTLIERS_SQL,
    "name_code_conflicts": NAME_CODE_CONFLICTS_SQL,
    "income_group_changes": INCOME_GROUP_CHANGES_SQL,
    "missing_infant_denominators": MISSING_INFANT_DENOMINATORS_SQL,
    "zero_dose_by_region": ZERO_DOSE_BY_REGION_SQL,
    "approx_distinct_reporting_countries": APPROX_DISTINCT_REPORTING_COUNTRIES_SQL,
    "bop_comparator_entity_weighted": BOP_COMPARATOR_ENTITY_WEIGHTED_SQL,
    "vaccine_spent_comparator_yearly_dimension": VACCINE_SPENT_COMPARATOR_YEARLY_DIMENSION_SQL,
    "government_share_trend": GOVERNMENT_SHARE_TREND_SQL,
    "macro_gap_interpolation": MACRO_GAP_INTERPOLATION_SQL,
    "land_api_tables": LAND_API_TABLES_SQL,
    "api_extraction_audit": API_EXTRACTION_AUDIT_SQL,
    "financing_latest_revision": FINANCING_LATEST_REVISION_SQL,
    "financing_snapshot_as_of": FINANCING_SNAPSHOT_AS_OF_SQL,
    "financing_change_log": FINANCING_CHANGE_LOG_SQL,
    "financing_late_rows": FINANCING_LATE_ROWS_SQL,
    "income_group_history": INCOME_GROUP_HISTORY_SQL,
    "revision_heavy_hitters": REVISION_HEAVY_HITTERS_SQL,
    "year_over_year_spend_change": YEAR_OVER_YEAR_SPEND_CHANGE_SQL,
    "spend_per_infant_drivers": SPEND_PER_INFANT_DRIVERS_SQL,
    "fin_sus_ratio_of_sums": FIN_SUS_RATIO_OF_SUMS_SQL,
    "fin_sus_comparator": FIN_SUS_COMPARATOR_SQL,
    "government_share_detail": GOVERNMENT_SHARE_DETAIL_SQL,
    "financing_entity_dimension": FINANCING_ENTITY_DIMENSION_SQL,
    "surviving_infants": SURVIVING_INFANTS_SQL,
    "spend_per_infant_detail": SPEND_PER_INFANT_DETAIL_SQL,
    "vaccine_spent_comparator": VACCINE_SPENT_COMPARATOR_SQL,
    "bop_comparator": BOP_COMPARATOR_SQL,
    "country_year_group_sizes": COUNTRY_YEAR_GROUP_SIZES_SQL,
    "financing_wide": FINANCING_WIDE_SQL,
    "health_indicators_wide": HEALTH_INDICATORS_WIDE_SQL,
    "zero_dose": ZERO_DOSE_SQL,
    "weo_cells_long": WEO_CELLS_LONG_SQL,
    "weo_macro_panel": WEO_MACRO_PANEL_SQL,
    "weo_cell_quality": WEO_CELL_QUALITY_SQL,
    "primary_spend": PRIMARY_SPEND_SQL,
    "real_spend_index": REAL_SPEND_INDEX_SQL,
    "rebase_deflator": REBASE_DEFLATOR_SQL,
    "constant_usd_per_capita": CONSTANT_USD_PER_CAPITA_SQL,
    "constant_usd_per_capita_in_country": CONSTANT_USD_PER_CAPITA_IN_COUNTRY_SQL,
    "fiscal_indicators": FISCAL_INDICATORS_SQL,
    "usd_comparator": USD_COMPARATOR_SQL,
    "fiscal_band": FISCAL_BAND_SQL,
    "fiscal_band_distribution": FISCAL_BAND_DISTRIBUTION_SQL,
    "gghed_gge_comparator": GGHED_GGE_COMPARATOR_SQL,
}
