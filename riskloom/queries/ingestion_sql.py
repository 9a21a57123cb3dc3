"""DuckDB SQL for the ingestion and export queries."""

# Defines the ``parsed`` CTE: CSV extract lines split into named fields, each line with a validation status.
_PARSED = r"""lines AS (
    SELECT file_id, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS quotes_pair_up,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM extract_lines WHERE line_text <> ''),
fields AS (
    SELECT l.file_id, l.line_no, lower(unnest(h.fields)) AS column_name, nullif(unnest(l.fields), '') AS text
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.quotes_pair_up AND h.quotes_pair_up AND len(l.fields) = len(h.fields)),
records AS (
    SELECT file_id, line_no, map(list(column_name), list(text)) AS record,
           bool_or(NOT CASE column_type
               WHEN 'BIGINT' THEN text SIMILAR TO '-?\d+(\.0)?'
               WHEN 'INTEGER' THEN text SIMILAR TO '-?\d+(\.0)?'
               WHEN 'DOUBLE' THEN text SIMILAR TO '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|-?inf|nan'
               WHEN 'DATE' THEN text = coalesce(try_cast(text AS DATE)::VARCHAR, '') END) AS has_bad_value
    FROM fields LEFT JOIN (DESCRIBE patient_snapshots) USING (column_name) GROUP BY ALL),
parsed AS (
    SELECT file_id, line_no,
           CASE WHEN record IS NULL THEN 'bad_shape' WHEN has_bad_value THEN 'bad_value' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN record END AS r,
           r['patient_id'] AS patient_id, r['snapshot_date']::DATE AS snapshot_date,
           r['county_fips'] AS county_fips, r['county'] AS county,
           r['past_encounter_count_12m']::BIGINT AS past_encounter_count_12m,
           r['past_medication_to_encounter_ratio']::DOUBLE AS ratio,
           r['current_encounter_count_12m']::BIGINT AS current_encounter_count_12m,
           r['current_clinical_concept_count']::BIGINT AS current_clinical_concept_count
    FROM lines LEFT JOIN records USING (file_id, line_no) WHERE line_no > 1)"""

INGEST_SNAPSHOT_EXTRACTS = f"""
WITH {_PARSED}
SELECT file_id, line_no, status, patient_id, snapshot_date, county_fips, county, past_encounter_count_12m,
       CASE WHEN isfinite(ratio) THEN ratio END AS past_medication_to_encounter_ratio,
       current_clinical_concept_count
FROM parsed
"""

UPSERT_SNAPSHOT_EXTRACTS = f"""
WITH {_PARSED}
SELECT patient_id, snapshot_date,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(row_id) OVER (PARTITION BY patient_id, snapshot_date) > 0 THEN 'updated'
            ELSE 'inserted' END AS action,
       file_id, line_no, county, past_encounter_count_12m, current_encounter_count_12m
FROM (SELECT * FROM patient_snapshots UNION ALL BY NAME SELECT * FROM parsed)
WHERE patient_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, snapshot_date ORDER BY file_id DESC NULLS LAST, line_no DESC, row_id DESC) = 1
"""

EXPORT_SORTED_HISTORIES = """
SELECT row_id,
       row_number() OVER (ORDER BY patient_id NULLS LAST, snapshot_date NULLS LAST, row_id) AS sort_position,
       nullif(patient_id, '') AS patient_id, snapshot_date,
       nullif(census_tract_geoid, '') AS census_tract_geoid, nullif(gender, '') AS gender,
       nullif(county, '') AS county, past_encounter_count_12m,
       CASE WHEN isfinite(past_medication_to_encounter_ratio)
            THEN past_medication_to_encounter_ratio END AS past_medication_to_encounter_ratio
FROM patient_snapshots
"""
