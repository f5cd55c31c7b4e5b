"""DuckDB SQL stating what the warehouse and profiling jobs return.

Each constant is an independent formulation of one job over the landing
tables registered as views under their own names. It joins facts to
dimensions by natural key instead of surrogate key, so it holds for any key
numbering. The test suite compares every job with its constant.
"""

from __future__ import annotations

A = "'incarichi di collaborazione'"
B = "'incarichi conferiti'"


def _tc(x: str) -> str:
    """Title case: first character of each run of letters and digits upper, the rest lower."""
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
            f"lambda t: CASE WHEN regexp_matches(t, '^[\\p{{L}}\\p{{Nd}}]') THEN upper(t[1]) || lower(t[2:]) "
            f"ELSE t END), '') END")


_TITLES_RE = ("direttore settore entrate dott\\.|il direttore del settore dott\\.|avvocato|dott\\.ssa|dr\\.ssa|"
              "arch\\.|dott\\.|avv,|avv\\.|ing\\.|dr\\.")

STAGED = f"""
staged AS (
  SELECT {A} AS source_system, id, n_pg_atto AS act_number, anno_pg_atto AS act_year, oggetto AS act_subject,
         classificazione_incarichi AS class_code, descrizione_classificazione_incarichi AS class_description,
         norma_o_titolo AS legal_basis, CAST(importo AS DECIMAL(18,2)) AS amount,
         {_tc('settore_dipartimento_area')} AS unit, {_tc('responsabile')} AS manager,
         {_tc('ragione_sociale')} AS contractor, partita_iva AS vat_number, codice_fiscale AS tax_code,
         durata_dal AS start_date, durata_al AS end_date
  FROM collab_assignments WHERE importo IS NOT NULL
  UNION ALL
  SELECT {B}, id, n_pg_atto, anno_pg_atto, NULL, classificazione_incarico, NULL, NULL,
         CAST(compenso_previsto AS DECIMAL(18,2)), {_tc('struttura_conferente')},
         {_tc('responsabile_della_struttura_conferente')}, NULL, NULL, NULL, data_inizio_incarico, data_fine_incarico
  FROM conferred_assignments WHERE compenso_previsto IS NOT NULL
)"""


def _cleaning(source: str, col: str) -> str:
    """CTE body cleaning names in ``col`` of ``source``: stripped, via, alias_used, cleaned."""
    return f"""
  SELECT s.*,
    CASE WHEN ends_with(lower(s.stripped), 'a.i') OR ends_with(lower(s.stripped), 'a.i.') THEN 'suffix'
         WHEN al.alias IS NOT NULL THEN 'alias' ELSE 'none' END AS via,
    CASE WHEN ends_with(lower(s.stripped), 'a.i') OR ends_with(lower(s.stripped), 'a.i.') THEN NULL
         ELSE al.alias END AS alias_used,
    trim(CASE WHEN ends_with(lower(s.stripped), 'a.i') THEN left(s.stripped, length(s.stripped) - 3)
              WHEN ends_with(lower(s.stripped), 'a.i.') THEN left(s.stripped, length(s.stripped) - 4)
              WHEN al.alias IS NOT NULL THEN {_tc('al.canonical')}
              ELSE s.stripped END, ' ') AS cleaned
  FROM (SELECT *, trim(regexp_replace({col}, '{_TITLES_RE}', '', 'gi'), ' ') AS stripped FROM {source}) s
  LEFT JOIN manager_aliases al ON lower(s.stripped) = lower(al.alias)"""


CLEANSING = f"""
originals AS (
  SELECT manager AS manager_original, bool_or(source_system = {A}) AS in_a
  FROM staged WHERE manager IS NOT NULL AND trim(manager, ' ') <> '' GROUP BY manager
),
cleansing AS ({_cleaning('originals', 'manager_original')})"""

MEMBERS = f"""
unit_members AS (
  SELECT unit, CASE WHEN bool_or(source_system = {A}) THEN {A} ELSE {B} END AS source_system
  FROM staged WHERE unit IS NOT NULL GROUP BY unit
),
class_members AS (
  SELECT class_code, max(class_description) AS class_description FROM staged
  WHERE source_system = {A} GROUP BY class_code
),
contractor_members AS (
  SELECT contractor, max(vat_number) AS vat_number, max(tax_code) AS tax_code FROM staged
  WHERE source_system = {A} GROUP BY contractor
),
act_members AS (
  SELECT act_number,
         CASE WHEN bool_or(source_system = {A}) THEN max(act_year) FILTER (WHERE source_system = {A})
              ELSE max(act_year) END AS act_year,
         max(act_subject) FILTER (WHERE source_system = {A}) AS act_subject,
         max(legal_basis) FILTER (WHERE source_system = {A}) AS legal_basis,
         CASE WHEN bool_or(source_system = {A}) THEN {A} ELSE {B} END AS source_system
  FROM staged WHERE act_number IS NOT NULL GROUP BY act_number
),
manager_members AS (
  SELECT cleaned AS manager, CASE WHEN bool_or(in_a) THEN {A} ELSE {B} END AS source_system
  FROM cleansing GROUP BY cleaned
)"""

FACT = f"""
fact AS (
  SELECT s.source_system, s.id, s.amount, s.act_number, s.act_year, s.unit, s.manager, s.contractor,
         s.start_date, s.end_date, s.class_code AS class_code_original,
         CASE WHEN s.class_code = 'z1' THEN 'z5' ELSE s.class_code END AS class_code,
         CASE WHEN s.start_date <= s.end_date THEN CAST(datediff('day', s.start_date, s.end_date) AS INT) END
           AS duration_days,
         u.unit IS NOT NULL AS unit_hit, cm.class_code IS NOT NULL AS class_hit,
         ct.contractor IS NOT NULL AS contractor_hit, am.act_number IS NOT NULL AS act_hit,
         mm.manager IS NOT NULL AS manager_hit, mm.manager AS manager_clean, mm.source_system AS manager_source,
         cm.class_description, ct.vat_number, ct.tax_code, am.act_year AS member_act_year,
         am.act_subject AS member_act_subject, am.source_system AS act_source
  FROM staged s
  LEFT JOIN unit_members u ON s.unit = u.unit
  LEFT JOIN class_members cm ON (CASE WHEN s.class_code = 'z1' THEN 'z5' ELSE s.class_code END) = cm.class_code
  LEFT JOIN contractor_members ct ON s.contractor = ct.contractor
  LEFT JOIN act_members am ON s.act_number = am.act_number
  LEFT JOIN cleansing c ON s.manager = c.manager_original
  LEFT JOIN manager_members mm ON c.cleaned = mm.manager
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WAREHOUSE = _with(STAGED, CLEANSING, MEMBERS, FACT)

AMOUNT_BY_UNIT_SOURCE = WAREHOUSE + """
SELECT CASE WHEN unit_hit THEN unit ELSE '*** struttura fittizia' END AS unit, source_system,
       CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM fact GROUP BY 1, 2"""

AMOUNT_BY_START_QUARTER = WAREHOUSE + """
SELECT CAST(coalesce(year(start_date), 1900) AS INT) AS year,
       coalesce('q' || CAST(quarter(start_date) AS VARCHAR), '*** trimestre fittizio') AS quarter, source_system,
       CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM fact GROUP BY 1, 2, 3"""

_MONTHS = "['gennaio','febbraio','marzo','aprile','maggio','giugno','luglio','agosto','settembre','ottobre','novembre','dicembre']"
_DAYS = "['lunedì','martedì','mercoledì','giovedì','venerdì','sabato','domenica']"

AMOUNT_BY_START_MONTH = WAREHOUSE + f"""
SELECT year, month, month_name, assignments, amount, CAST(amount AS DOUBLE) / assignments AS average_amount FROM (
  SELECT CAST(coalesce(year(start_date), 1900) AS INT) AS year, CAST(coalesce(month(start_date), 1) AS INT) AS month,
         coalesce({_MONTHS}[month(start_date)], '*** mese fittizio') AS month_name,
         CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM fact GROUP BY 1, 2, 3)"""

MANAGER_WORKLOAD = WAREHOUSE + """
SELECT CASE WHEN manager_hit THEN manager_clean ELSE '*** responsabile fittizio' END AS manager,
       CASE WHEN manager_hit THEN manager_source ELSE 'etl' END AS source_system,
       CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       avg(duration_days) AS average_duration
FROM fact GROUP BY 1, 2"""

CONTRACTOR_TOTALS = WAREHOUSE + """
SELECT CASE WHEN contractor_hit THEN contractor ELSE '*** soggetto fittizio' END AS contractor,
       CASE WHEN contractor_hit THEN vat_number END AS vat_number,
       CASE WHEN contractor_hit THEN tax_code END AS tax_code,
       CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       min(start_date) AS first_start, max(end_date) AS last_end
FROM fact GROUP BY 1, 2, 3"""

DURATION_BY_CLASS = WAREHOUSE + """
SELECT CASE WHEN class_hit THEN class_code END AS class_code,
       CASE WHEN class_hit THEN class_description ELSE '*** classificazione fittizia' END AS class_description,
       CAST(count(*) AS BIGINT) AS assignments, CAST(count(duration_days) AS BIGINT) AS with_duration,
       min(duration_days) AS min_days, max(duration_days) AS max_days, avg(duration_days) AS average_days
FROM fact GROUP BY 1, 2"""

ACT_TOTALS = WAREHOUSE + """
SELECT CASE WHEN act_hit THEN act_number END AS act_number,
       CASE WHEN act_hit THEN member_act_year END AS act_year,
       CASE WHEN act_hit THEN member_act_subject ELSE '*** atto fittizio' END AS act_subject,
       CASE WHEN act_hit THEN act_source ELSE 'etl' END AS source_system,
       CAST(count(*) AS BIGINT) AS assignments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       CAST(count(DISTINCT CASE WHEN contractor_hit THEN 'm:' || contractor ELSE 'u' END) AS BIGINT) AS contractors
FROM fact GROUP BY 1, 2, 3, 4"""

CLASS_RECODE_IMPACT = WAREHOUSE + """
SELECT source_system, class_code_original, class_code,
       coalesce(class_code IS DISTINCT FROM class_code_original, false) AS recoded,
       bool_or(class_hit) AS has_member, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM fact GROUP BY 1, 2, 3"""

_UNKNOWN_FLAGS = [("act", "NOT act_hit"), ("classification", "NOT class_hit"), ("unit", "NOT unit_hit"),
                  ("contractor", "NOT contractor_hit"), ("manager", "NOT manager_hit"),
                  ("start_date", "start_date IS NULL"), ("end_date", "end_date IS NULL")]

UNKNOWN_MEMBER_USAGE = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, {src} AS source_system, "
    f"CAST(count(*) FILTER (WHERE {cond} AND source_system = {src}) AS BIGINT) AS rows, "
    f"CAST(coalesce(sum(amount) FILTER (WHERE {cond} AND source_system = {src}), 0) AS DECIMAL(28,2)) AS amount "
    f"FROM fact"
    for dim, cond in _UNKNOWN_FLAGS for src in (A, B))

UNMATCHED_LOOKUP_VALUES = WAREHOUSE + """
SELECT lookup, value, source_system, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'unit' AS lookup, unit AS value, source_system FROM fact WHERE NOT unit_hit
  UNION ALL SELECT 'classification', class_code, source_system FROM fact WHERE NOT class_hit
  UNION ALL SELECT 'contractor', contractor, source_system FROM fact WHERE NOT contractor_hit
  UNION ALL SELECT 'act', CAST(act_number AS VARCHAR), source_system FROM fact WHERE NOT act_hit
  UNION ALL SELECT 'manager', manager, source_system FROM fact WHERE NOT manager_hit
) WHERE value IS NOT NULL AND trim(value, ' ') <> ''
GROUP BY 1, 2, 3"""

MART_PRUNING_SUMMARY = WAREHOUSE + f"""
, sizes AS (
  SELECT 'dim_act' AS table_name, (SELECT count(*) FROM act_members) + 1 AS integ,
         (SELECT count(DISTINCT act_number) FROM fact WHERE act_hit) AS used,
         (SELECT bool_or(NOT act_hit) FROM fact) AS unk
  UNION ALL SELECT 'dim_classification', (SELECT count(*) FROM class_members) + 1,
         (SELECT count(DISTINCT class_code) FROM fact WHERE class_hit), (SELECT bool_or(NOT class_hit) FROM fact)
  UNION ALL SELECT 'dim_unit', (SELECT count(*) FROM unit_members) + 1,
         (SELECT count(DISTINCT unit) FROM fact WHERE unit_hit), (SELECT bool_or(NOT unit_hit) FROM fact)
  UNION ALL SELECT 'dim_contractor', (SELECT count(*) FROM contractor_members) + 1,
         (SELECT count(DISTINCT contractor) FROM fact WHERE contractor_hit), (SELECT bool_or(NOT contractor_hit) FROM fact)
  UNION ALL SELECT 'dim_manager', (SELECT count(*) FROM manager_members) + 1,
         (SELECT count(DISTINCT manager_clean) FROM fact WHERE manager_hit), (SELECT bool_or(NOT manager_hit) FROM fact)
  UNION ALL SELECT 'dim_start_date', (SELECT count(DISTINCT start_date) FROM staged) + 1,
         (SELECT count(DISTINCT start_date) FROM fact), (SELECT bool_or(start_date IS NULL) FROM fact)
  UNION ALL SELECT 'dim_end_date', (SELECT count(DISTINCT end_date) FROM staged) + 1,
         (SELECT count(DISTINCT end_date) FROM fact), (SELECT bool_or(end_date IS NULL) FROM fact)
)
SELECT table_name, CAST(integ AS BIGINT) AS integration_members,
       CAST(used + CASE WHEN unk THEN 1 ELSE 0 END AS BIGINT) AS mart_members,
       CAST(integ - used - CASE WHEN unk THEN 1 ELSE 0 END AS BIGINT) AS pruned, coalesce(unk, false) AS unknown_kept
FROM sizes"""

_LANDING_AMOUNTS = f"""
landing AS (
  SELECT {A} AS source_system, importo AS amount_text FROM collab_assignments
  UNION ALL SELECT {B}, compenso_previsto FROM conferred_assignments
)"""

LOAD_ROW_INVARIANTS = _with(STAGED, CLEANSING, MEMBERS, FACT, _LANDING_AMOUNTS) + f"""
, counts AS (
  SELECT src.source_system,
    (SELECT count(*) FROM landing l WHERE l.source_system = src.source_system) AS landing_rows,
    (SELECT count(*) FROM landing l WHERE l.source_system = src.source_system AND amount_text IS NOT NULL) AS amount_rows,
    (SELECT count(*) FROM staged s WHERE s.source_system = src.source_system) AS staged_rows,
    (SELECT count(*) FROM fact f WHERE f.source_system = src.source_system) AS fact_rows
  FROM (VALUES ({A}), ({B})) src(source_system)
)
SELECT source_system, CAST(landing_rows AS BIGINT) AS landing_rows, CAST(amount_rows AS BIGINT) AS amount_rows,
       CAST(staged_rows AS BIGINT) AS staged_rows, CAST(fact_rows AS BIGINT) AS fact_rows,
       CAST(fact_rows AS BIGINT) AS mart_rows,
       amount_rows = staged_rows AND staged_rows = fact_rows AS holds
FROM counts"""

RECONCILE_LAYERS = WAREHOUSE + f"""
SELECT CAST(sum(CAST(importo AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount, {A} AS source_system,
       'openbo_landing' AS layer FROM collab_assignments
UNION ALL
SELECT CAST(sum(CAST(compenso_previsto AS DECIMAL(18,2))) AS DECIMAL(28,2)), {B}, 'openbo_landing'
FROM conferred_assignments
UNION ALL
SELECT CAST(sum(amount) AS DECIMAL(28,2)), source_system, 'openbo_integration' FROM fact GROUP BY source_system
UNION ALL
SELECT CAST(sum(amount) AS DECIMAL(28,2)), source_system, 'openbo_dwh' FROM fact GROUP BY source_system"""

RECONCILE_DIFFERENCES = "WITH rec AS (" + RECONCILE_LAYERS + """
)
SELECT source_system, landing_amount, integration_amount, mart_amount,
       CAST(integration_amount - landing_amount AS DECIMAL(29,2)) AS integration_minus_landing,
       CAST(mart_amount - integration_amount AS DECIMAL(29,2)) AS mart_minus_integration,
       (landing_amount IS NOT DISTINCT FROM integration_amount)
         AND (integration_amount IS NOT DISTINCT FROM mart_amount) AS balanced
FROM (
  SELECT source_system,
    CAST(max(amount) FILTER (WHERE layer = 'openbo_landing') AS DECIMAL(28,2)) AS landing_amount,
    CAST(max(amount) FILTER (WHERE layer = 'openbo_integration') AS DECIMAL(28,2)) AS integration_amount,
    CAST(max(amount) FILTER (WHERE layer = 'openbo_dwh') AS DECIMAL(28,2)) AS mart_amount,
    bool_or(layer = 'openbo_landing') AS has_landing
  FROM rec GROUP BY source_system
) WHERE has_landing"""

CHECK_PRIMARY_KEYS = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS BIGINT) AS key_value, CAST(NULL AS VARCHAR) AS problem,
       CAST(NULL AS BIGINT) AS occurrences
WHERE false"""

CHECK_FOREIGN_KEYS = """
SELECT CAST(NULL AS VARCHAR) AS fact_column, CAST(NULL AS BIGINT) AS key_value, CAST(NULL AS BIGINT) AS fact_rows
WHERE false"""

_CODES = [("warning: data fine minore di data inizio", "{start} > {end}"),
          ("warning: responsabile mancante", "{manager} IS NULL OR {manager} = ''"),
          ("error: importo mancante", "{amount} IS NULL")]


def _errors(table: str, start: str, end: str, manager: str, amount: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT *, '{code}' AS error_code FROM {table} WHERE "
        + cond.format(start=start, end=end, manager=manager, amount=amount)
        for code, cond in _CODES)


ERROR_ROWS_COLLAB = _errors("collab_assignments", "durata_dal", "durata_al", "responsabile", "importo")

ERROR_ROWS_CONFERRED = _errors("conferred_assignments", "data_inizio_incarico", "data_fine_incarico",
                               "responsabile_della_struttura_conferente", "compenso_previsto")

LANDING_AUDIT = f"""
SELECT {A} AS source_system, error_code, CAST(count(*) AS BIGINT) AS rows FROM ({ERROR_ROWS_COLLAB}) GROUP BY 2
UNION ALL
SELECT {B}, error_code, CAST(count(*) AS BIGINT) FROM ({ERROR_ROWS_CONFERRED}) GROUP BY 2"""


def _calendar(col: str, sfx: str) -> str:
    return _with(STAGED) + f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key{sfx}, d AS date{sfx},
       CAST(month(d) AS INT) AS month{sfx}, CAST(year(d) AS INT) AS year{sfx},
       {_MONTHS}[month(d)] AS month_name{sfx}, 'q' || CAST(quarter(d) AS VARCHAR) AS quarter{sfx},
       {_DAYS}[isodow(d)] AS day_name{sfx}, 'etl' AS source_system
FROM (SELECT DISTINCT {col} AS d FROM staged WHERE {col} IS NOT NULL)
UNION ALL
SELECT -1, DATE '1900-01-01', 1, 1900, '*** mese fittizio', '*** trimestre fittizio', '*** giorno fittizio', 'etl'"""


DIM_START_DATE = _calendar("start_date", "")
DIM_END_DATE = _calendar("end_date", "_end")

MANAGER_MAPPING = _with(STAGED, CLEANSING) + "SELECT cleaned AS manager, manager_original FROM cleansing"

ACT_KEY_PROFILE = _with(STAGED) + f"""
, acts AS (SELECT act_number, act_year FROM staged WHERE source_system = {A} AND act_number IS NOT NULL)
SELECT 'act_number' AS candidate, CAST(count(DISTINCT act_number) AS BIGINT) AS groups,
       CAST(0 AS BIGINT) AS extra_groups FROM acts
UNION ALL
SELECT 'act_number, act_year', CAST((SELECT count(*) FROM (SELECT DISTINCT act_number, act_year FROM acts)) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT act_number, act_year FROM acts))
            - (SELECT count(DISTINCT act_number) FROM acts) AS BIGINT)"""

CONTRACTOR_VARIANT_PROFILE = _with(STAGED) + f"""
, variants AS (
  SELECT DISTINCT contractor, coalesce(vat_number, '***missing') AS v, coalesce(tax_code, '***missing') AS t
  FROM staged WHERE source_system = {A}
), per_name AS (SELECT contractor, count(*) AS n FROM variants GROUP BY contractor)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS inconsistent_keys
FROM per_name"""

CROSS_FEED_ACT_OVERLAP = _with(STAGED) + f"""
SELECT act_number, rows_a, rows_b, years_a, years_b, year_kept, years_a = years_b AS same_years FROM (
  SELECT act_number,
    CAST(count(*) FILTER (WHERE source_system = {A}) AS BIGINT) AS rows_a,
    CAST(count(*) FILTER (WHERE source_system = {B}) AS BIGINT) AS rows_b,
    coalesce(list_sort(list(DISTINCT act_year) FILTER (WHERE source_system = {A} AND act_year IS NOT NULL)),
             CAST([] AS INT[])) AS years_a,
    coalesce(list_sort(list(DISTINCT act_year) FILTER (WHERE source_system = {B} AND act_year IS NOT NULL)),
             CAST([] AS INT[])) AS years_b,
    max(act_year) FILTER (WHERE source_system = {A}) AS year_kept
  FROM staged WHERE act_number IS NOT NULL GROUP BY act_number
) WHERE rows_a > 0 AND rows_b > 0"""

ACT_YEAR_CONFLICTS = _with(STAGED) + f"""
SELECT act_number, years, rows, sources FROM (
  SELECT act_number, list_sort(list(DISTINCT act_year) FILTER (WHERE act_year IS NOT NULL)) AS years,
         CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_system) AS INT) AS sources
  FROM staged WHERE act_number IS NOT NULL GROUP BY act_number
) WHERE len(years) >= 2"""

def _duplicates(table: str, src: str, cols: list[str]) -> str:
    listed = ", ".join(["id"] + cols)
    return f"""
SELECT {src} AS source_system, id, CAST(count(*) AS BIGINT) AS copies FROM {table}
GROUP BY {listed} HAVING count(*) >= 2"""


_COLLAB_COLS = ["n_pg_atto", "anno_pg_atto", "oggetto", "classificazione_incarichi",
                "descrizione_classificazione_incarichi", "norma_o_titolo", "importo", "settore_dipartimento_area",
                "servizio", "uo", "dirigente", "responsabile", "ragione_sociale", "partita_iva", "codice_fiscale",
                "durata_dal", "durata_al", "curriculum_link"]
_CONFERRED_COLS = ["n_pg_atto", "anno_pg_atto", "classificazione_incarico", "descrizione_incarico",
                   "data_inizio_incarico", "data_fine_incarico", "durata_incarico", "compenso_previsto",
                   "struttura_conferente", "responsabile_della_struttura_conferente"]


def _repeated(table: str, src: str, cols: list[str]) -> str:
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in cols)
    return f"""
SELECT {src} AS source_system, id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE t2.id = t.id)) AS BIGINT) AS versions,
       list_filter([{flags}], lambda x: x IS NOT NULL) AS changed_columns
FROM {table} t GROUP BY id
HAVING (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t3 WHERE t3.id = t.id)) >= 2"""


DUPLICATE_LANDING_ROWS = (_duplicates("collab_assignments", A, _COLLAB_COLS) + "\nUNION ALL\n"
                          + _duplicates("conferred_assignments", B, _CONFERRED_COLS))

REPEATED_IDS_WITH_CHANGES = (_repeated("collab_assignments", A, _COLLAB_COLS) + "\nUNION ALL\n"
                             + _repeated("conferred_assignments", B, _CONFERRED_COLS))


def _parse_check(table: str, src: str, col: str) -> str:
    ok = f"{col} IS NOT NULL AND regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?')"
    return f"""
SELECT {src} AS source_system, CAST(count(*) AS BIGINT) AS landing_rows,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_amounts,
       CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({ok})) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE {ok} AND length(split_part({col}, '.', 2)) > 2) AS BIGINT) AS rounded,
       CAST(count(*) FILTER (WHERE {ok} AND CAST({col} AS DOUBLE) < 0) AS BIGINT) AS negative,
       CAST(sum(CAST({col} AS DECIMAL(18,2))) FILTER (WHERE {ok}) AS DECIMAL(28,2)) AS total
FROM {table}"""


AMOUNT_PARSE_CHECK = (_parse_check("collab_assignments", A, "importo") + "\nUNION ALL\n"
                      + _parse_check("conferred_assignments", B, "compenso_previsto"))

NAME_TITLE_CASE = f"""
SELECT column_name, raw, {_tc('raw')} AS title_cased FROM (
  SELECT DISTINCT column_name, raw FROM (
    SELECT 'unit' AS column_name, settore_dipartimento_area AS raw FROM collab_assignments
    UNION ALL SELECT 'unit', struttura_conferente FROM conferred_assignments
    UNION ALL SELECT 'manager', responsabile FROM collab_assignments
    UNION ALL SELECT 'manager', responsabile_della_struttura_conferente FROM conferred_assignments
    UNION ALL SELECT 'contractor', ragione_sociale FROM collab_assignments
  ) WHERE raw IS NOT NULL
)"""

MANAGER_CLEANSING_TRACE = f"""
WITH raw_names AS (
  SELECT DISTINCT {A} AS source_system, responsabile AS raw FROM collab_assignments
  UNION SELECT DISTINCT {B}, responsabile_della_struttura_conferente FROM conferred_assignments
), traced AS (
  SELECT source_system, raw, {_tc('raw')} AS title_cased, raw IS NULL OR trim(raw, ' ') = '' AS excluded
  FROM raw_names
), cleaned AS ({_cleaning('traced', 'title_cased')})
SELECT source_system, raw, title_cased, excluded,
       CASE WHEN NOT excluded THEN stripped END AS stripped, CASE WHEN NOT excluded THEN cleaned END AS cleaned,
       CASE WHEN NOT excluded THEN via END AS via
FROM cleaned"""

_PREFIXES = ["ing.", "arch.", "avv.", "avv,", "avvocato", "il direttore del settore dott.",
             "direttore settore entrate dott.", "dott.ssa", "dott.", "dr.ssa", "dr."]

MANAGER_PREFIX_STRIP = _with(STAGED) + """
SELECT manager, trim(CASE """ + " ".join(
    f"WHEN starts_with(lower(manager), '{p}') THEN substring(manager, {len(p) + 1})" for p in _PREFIXES) + """
  ELSE manager END, ' ') AS stripped
FROM (SELECT DISTINCT manager FROM staged WHERE manager IS NOT NULL AND trim(manager, ' ') <> '')"""

UNIT_NAME_VARIANTS = _with(STAGED) + """
SELECT normalized, list_sort(list(unit)) AS members, CAST(count(*) AS INT) AS member_count FROM (
  SELECT DISTINCT unit, lower(replace(trim(unit, ' '), '’', '''')) AS normalized FROM staged WHERE unit IS NOT NULL
) GROUP BY normalized HAVING count(*) >= 2"""

ALIAS_USAGE = WAREHOUSE + """
SELECT a.alias, a.canonical,
  CAST((SELECT count(*) FROM cleansing c WHERE c.via = 'alias' AND lower(c.alias_used) = lower(a.alias)) AS BIGINT)
    AS originals,
  CAST((SELECT count(*) FROM staged s JOIN cleansing c ON s.manager = c.manager_original
        WHERE c.via = 'alias' AND lower(c.alias_used) = lower(a.alias)) AS BIGINT) AS fact_rows
FROM manager_aliases a"""

CORPUS_SELECTION = """
SELECT file_id, path, name FROM source_files
WHERE (ends_with(name, '.py') OR ends_with(name, '.sql'))
  AND NOT contains(coalesce(regexp_extract(path, '^(.*)/', 1), ''), '.github')
  AND NOT contains(coalesce(regexp_extract(path, '^(.*)/', 1), ''), 'venv')
  AND NOT contains(coalesce(regexp_extract(path, '^(.*)/', 1), ''), '__pycache__')
  AND path <> './explain_code.py'"""

# Job name -> its DuckDB SQL.
BY_JOB = {
    "error_rows_collab": ERROR_ROWS_COLLAB,
    "error_rows_conferred": ERROR_ROWS_CONFERRED,
    "landing_audit": LANDING_AUDIT,
    "dim_start_date": DIM_START_DATE,
    "dim_end_date": DIM_END_DATE,
    "manager_mapping": MANAGER_MAPPING,
    "reconcile_layers": RECONCILE_LAYERS,
    "reconcile_differences": RECONCILE_DIFFERENCES,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "amount_by_unit_source": AMOUNT_BY_UNIT_SOURCE,
    "amount_by_start_quarter": AMOUNT_BY_START_QUARTER,
    "amount_by_start_month": AMOUNT_BY_START_MONTH,
    "manager_workload": MANAGER_WORKLOAD,
    "contractor_totals": CONTRACTOR_TOTALS,
    "duration_by_class": DURATION_BY_CLASS,
    "act_totals": ACT_TOTALS,
    "class_recode_impact": CLASS_RECODE_IMPACT,
    "unknown_member_usage": UNKNOWN_MEMBER_USAGE,
    "unmatched_lookup_values": UNMATCHED_LOOKUP_VALUES,
    "mart_pruning_summary": MART_PRUNING_SUMMARY,
    "load_row_invariants": LOAD_ROW_INVARIANTS,
    "act_key_profile": ACT_KEY_PROFILE,
    "contractor_variant_profile": CONTRACTOR_VARIANT_PROFILE,
    "cross_feed_act_overlap": CROSS_FEED_ACT_OVERLAP,
    "act_year_conflicts": ACT_YEAR_CONFLICTS,
    "duplicate_landing_rows": DUPLICATE_LANDING_ROWS,
    "repeated_ids_with_changes": REPEATED_IDS_WITH_CHANGES,
    "amount_parse_check": AMOUNT_PARSE_CHECK,
    "name_title_case": NAME_TITLE_CASE,
    "manager_cleansing_trace": MANAGER_CLEANSING_TRACE,
    "manager_prefix_strip": MANAGER_PREFIX_STRIP,
    "unit_name_variants": UNIT_NAME_VARIANTS,
    "alias_usage": ALIAS_USAGE,
    "corpus_selection": CORPUS_SELECTION,
}


# Jobs whose surrogate keys, row ids or load time are open: SQL for every other
# column, with the columns to leave out of the comparison.
_MEMBER_CTES = _with(STAGED, CLEANSING, MEMBERS)

DIM_ACT = _MEMBER_CTES + """
SELECT CAST(NULL AS BIGINT) AS act_key, act_number, act_year, act_subject, legal_basis, source_system FROM act_members
UNION ALL SELECT -1, NULL, NULL, '*** atto fittizio', NULL, 'etl'"""

DIM_CLASSIFICATION = _MEMBER_CTES + f"""
SELECT CAST(NULL AS BIGINT) AS class_key, class_code, class_description, {A} AS source_system FROM class_members
UNION ALL SELECT -1, NULL, '*** classificazione fittizia', 'etl'"""

DIM_UNIT = _MEMBER_CTES + """
SELECT CAST(NULL AS BIGINT) AS unit_key, unit, source_system FROM unit_members
UNION ALL SELECT -1, '*** struttura fittizia', 'etl'"""

DIM_CONTRACTOR = _MEMBER_CTES + f"""
SELECT CAST(NULL AS BIGINT) AS contractor_key, contractor, vat_number, tax_code, {A} AS source_system
FROM contractor_members
UNION ALL SELECT -1, '*** soggetto fittizio', NULL, NULL, 'etl'"""

DIM_MANAGER = _MEMBER_CTES + """
SELECT CAST(NULL AS BIGINT) AS manager_key, manager, source_system FROM manager_members
UNION ALL SELECT -1, '*** responsabile fittizio', 'etl'"""

STAGED_FEEDS = _with(STAGED) + """
SELECT CAST(NULL AS BIGINT) AS row_id, id, act_number, act_year, act_subject, class_code, class_description,
       legal_basis, amount, unit, manager, contractor, vat_number, tax_code, start_date, end_date, source_system,
       CAST(NULL AS TIMESTAMP) AS load_timestamp
FROM staged"""

_DATE_KEY = "CAST(coalesce(year({d}) * 10000 + month({d}) * 100 + day({d}), -1) AS INT)"

INTEGRATION_FACT_LOAD = WAREHOUSE + f"""
SELECT CAST(NULL AS BIGINT) AS row_id, id, CAST(NULL AS BIGINT) AS unit_key, CAST(NULL AS BIGINT) AS class_key,
       {_DATE_KEY.format(d='start_date')} AS date_key, {_DATE_KEY.format(d='end_date')} AS date_key_end,
       CAST(NULL AS BIGINT) AS contractor_key, CAST(NULL AS BIGINT) AS manager_key, CAST(NULL AS BIGINT) AS act_key,
       amount, duration_days, act_number, act_year, class_code_original, class_code, unit, start_date, end_date,
       manager, contractor, source_system, CAST(NULL AS TIMESTAMP) AS load_timestamp
FROM fact"""

MART_STAR_VIEW = WAREHOUSE + f"""
SELECT CAST(NULL AS BIGINT) AS row_id, source_system, amount, duration_days,
       CASE WHEN unit_hit THEN unit ELSE '*** struttura fittizia' END AS unit,
       CASE WHEN class_hit THEN class_code END AS class_code,
       CASE WHEN class_hit THEN class_description ELSE '*** classificazione fittizia' END AS class_description,
       CASE WHEN contractor_hit THEN contractor ELSE '*** soggetto fittizio' END AS contractor,
       CASE WHEN manager_hit THEN manager_clean ELSE '*** responsabile fittizio' END AS manager,
       CASE WHEN act_hit THEN act_number END AS act_number, CASE WHEN act_hit THEN member_act_year END AS act_year,
       coalesce(start_date, DATE '1900-01-01') AS start_date,
       coalesce({_MONTHS}[month(start_date)], '*** mese fittizio') AS start_month_name,
       coalesce('q' || CAST(quarter(start_date) AS VARCHAR), '*** trimestre fittizio') AS start_quarter,
       coalesce({_DAYS}[isodow(start_date)], '*** giorno fittizio') AS start_day_name,
       coalesce(end_date, DATE '1900-01-01') AS end_date
FROM fact"""

CONTRACTOR_CONFLICT_PAIRS = _MEMBER_CTES + f"""
, variants AS (
  SELECT DISTINCT contractor, coalesce(vat_number, '***missing') AS v, coalesce(tax_code, '***missing') AS t
  FROM staged WHERE source_system = {A} AND contractor IS NOT NULL
)
SELECT a.contractor, a.v AS vat_number_a, a.t AS tax_code_a, b.v AS vat_number_b, b.t AS tax_code_b,
       CAST(NULL AS BIGINT) AS contractor_key, m.vat_number AS vat_number_kept, m.tax_code AS tax_code_kept
FROM variants a JOIN variants b ON a.contractor = b.contractor AND (a.v <> b.v OR a.t <> b.t)
LEFT JOIN contractor_members m ON a.contractor = m.contractor"""

CONTRACTOR_CONFLICT_VARIANTS = _MEMBER_CTES + f"""
, variants AS (
  SELECT DISTINCT contractor, coalesce(vat_number, '***missing') AS v, coalesce(tax_code, '***missing') AS t
  FROM staged WHERE source_system = {A} AND contractor IS NOT NULL
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY contractor) AS variants FROM variants
)
SELECT c.contractor, c.v AS vat_number, c.t AS tax_code, c.variants,
       CAST(NULL AS BIGINT) AS contractor_key, m.vat_number AS vat_number_kept, m.tax_code AS tax_code_kept
FROM counted c LEFT JOIN contractor_members m ON c.contractor = m.contractor
WHERE c.variants >= 2"""

# Job name -> (its DuckDB SQL, columns left out of the comparison).
BY_JOB_OPEN_KEYS = {
    "dim_act": (DIM_ACT, ("act_key",)),
    "dim_classification": (DIM_CLASSIFICATION, ("class_key",)),
    "dim_unit": (DIM_UNIT, ("unit_key",)),
    "dim_contractor": (DIM_CONTRACTOR, ("contractor_key",)),
    "dim_manager": (DIM_MANAGER, ("manager_key",)),
    "staged_feeds": (STAGED_FEEDS, ("row_id", "load_timestamp")),
    "integration_fact_load": (INTEGRATION_FACT_LOAD, ("row_id", "unit_key", "class_key", "contractor_key",
                                                      "manager_key", "act_key", "load_timestamp")),
    "mart_star_view": (MART_STAR_VIEW, ("row_id",)),
    "contractor_conflict_pairs": (CONTRACTOR_CONFLICT_PAIRS, ("contractor_key",)),
    "contractor_conflict_variants": (CONTRACTOR_CONFLICT_VARIANTS, ("contractor_key",)),
}
