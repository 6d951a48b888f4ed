"""DuckDB SQL equivalents of the ``names`` jobs. Archive loads are omitted because SQL cannot unzip files."""

NAMES_MOST_COMMON = """
    SELECT name, name_count AS count FROM name_counts WHERE birth_year = 2010 AND gender = 'F'
    ORDER BY name_count DESC NULLS LAST, name NULLS FIRST LIMIT 5"""

NAMES_LEAST_COMMON = """
    SELECT name, name_count AS count FROM name_counts WHERE birth_year = 2010 AND gender = 'M'
    ORDER BY name_count NULLS FIRST, name NULLS FIRST LIMIT 5"""

NAMES_TOP_BY_YEAR = """
    WITH ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY birth_year, gender ORDER BY births DESC, name))::INT AS place,
               births / nullif(sum(births) OVER (PARTITION BY birth_year, gender), 0) AS share
        FROM (SELECT birth_year, gender, name, sum(name_count)::BIGINT AS births FROM name_counts
              WHERE gender IN ('F', 'M') AND name IS NOT NULL AND name_count IS NOT NULL GROUP BY ALL))
    SELECT this.birth_year, this.gender, this.place, this.name, this.births, this.share, earlier.place AS previous_place
    FROM ranked this LEFT JOIN ranked earlier
      ON earlier.birth_year = this.birth_year - 1 AND earlier.gender = this.gender AND earlier.name = this.name
    WHERE this.place <= 5"""

NAMES_LOAD_QUARANTINE = r"""
    SELECT file_path, line_no,
           CASE WHEN len(fields) != 3 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[3], '(-?[0-9]{1,18})?') THEN 'bad_count' ELSE 'ok' END AS verdict,
           if(verdict = 'ok', nullif(fields[1], ''), NULL) AS name,
           if(verdict = 'ok', nullif(fields[2], ''), NULL) AS gender,
           if(verdict = 'ok', try_cast(fields[3] AS BIGINT), NULL) AS count
    FROM (SELECT *, regexp_replace(line_text, '\r\z', '') AS line, string_split(line, ',') AS fields FROM name_lines)
    WHERE line != ''"""

LOAD_CSV = f"""
    SELECT file_path, name, gender, count FROM ({NAMES_LOAD_QUARANTINE})
    QUALIFY bool_and(verdict = 'ok') OVER (PARTITION BY file_path)"""

NAMES_CATALOG_JOB = rf"""
    WITH files AS (
        SELECT DISTINCT file_path, 'names' || regexp_extract(file_path, 'yob([0-9]{{4}})\.txt\z', 1) AS table_name,
               file_path IN (SELECT file_path FROM ({NAMES_LOAD_QUARANTINE}) WHERE verdict != 'ok') AS refused
        FROM name_lines WHERE table_name != 'names')
    SELECT table_name, 'Name registers' AS description, 'name:string,gender:string,count:bigint' AS table_schema,
           count(loaded.file_path) AS row_count, count(*) FILTER (refused) AS refused_files,
           first(name ORDER BY count DESC NULLS LAST, name NULLS FIRST) FILTER (gender = 'F') AS most_common_name,
           max(count) FILTER (gender = 'F') AS most_common_count,
           first(name ORDER BY count NULLS FIRST, name NULLS FIRST) FILTER (gender = 'M') AS least_common_name,
           first(count ORDER BY count NULLS FIRST) FILTER (gender = 'M') AS least_common_count
    FROM files LEFT JOIN ({LOAD_CSV}) loaded ON files.file_path = loaded.file_path GROUP BY table_name"""
