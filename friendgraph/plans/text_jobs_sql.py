"""Reference SQL of the text jobs in :mod:`friendgraph.plans.text_jobs` and :mod:`friendgraph.plans.chains`.

Plain DuckDB SQL over the input tables as views (``adjacency_lines``,
``profile_lines``, ``saved_results``, ``friend_links``).  Each constant states
what one job returns, restating the line rules (field counts, decimal ids,
strict dates) independently of the Spark readers.
"""


def _decimal(x: str) -> str:
    """SQL test that ``x`` is a decimal integer fitting in a bigint."""
    return f"(regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


# Adjacency lines: field count, ids, reason and kept lists.
_ADJ = f"""
adj_parts AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
  FROM adjacency_lines
), adj_fields AS (
  SELECT *, trim(f[1]) AS uid_text, regexp_replace(coalesce(f[2], ''), ',+$', '') AS list_text
  FROM adj_parts
), adj_entries AS (
  SELECT *, CASE WHEN list_text = '' THEN []::VARCHAR[] ELSE string_split(list_text, ',') END AS entries
  FROM adj_fields
), adj_checked AS (
  SELECT *,
    CASE WHEN trim(line) = '' THEN 'blank'
         WHEN len(f) <> 2 THEN 'fields'
         WHEN NOT {_decimal('uid_text')}
           OR len(list_filter(entries, lambda x: NOT {_decimal('trim(x)')})) > 0 THEN 'id'
    END AS reason
  FROM adj_entries
), adj_kept AS (
  SELECT CAST(uid_text AS BIGINT) AS user_id,
         list_transform(entries, lambda x: CAST(trim(x) AS BIGINT)) AS friends
  FROM adj_checked WHERE reason IS NULL
), te AS (
  SELECT DISTINCT user_id, friend_id
  FROM (SELECT user_id, unnest(friends) AS friend_id FROM adj_kept)
  WHERE friend_id <> user_id
)"""

# Profile lines: field count, id, strict date, and the last kept line per user.
_PROF = f"""
prof_parts AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM profile_lines
), prof_checked AS (
  SELECT *, trim(f[1]) AS uid_text,
    CASE WHEN trim(line) = '' THEN 'blank'
         WHEN len(f) <> 10 THEN 'fields'
         WHEN NOT {_decimal('trim(f[1])')} THEN 'id'
    END AS reason
  FROM prof_parts
), prof_kept AS (
  SELECT file_name, line_no, CAST(uid_text AS BIGINT) AS user_id,
         f[2] AS first_name, f[3] AS field_2, f[4] AS address, f[5] AS city, f[6] AS state,
         f[7] AS field_6, f[8] AS field_7, f[9] AS field_8,
         CASE WHEN regexp_full_match(f[10], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(f[10], '%m/%d/%Y') AS DATE) END AS birth_date
  FROM prof_checked WHERE reason IS NULL
), tp AS (
  SELECT * EXCLUDE (file_name, line_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn FROM prof_kept
  ) WHERE rn = 1
)"""

# Pairs, mutual friends and counts over the text edges.
_TEXT_PAIRS = """
listing AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a
  FROM te GROUP BY 1, 2
), shared AS (
  SELECT p.user_a, p.user_b, ea.friend_id
  FROM listing p
  JOIN te ea ON ea.user_id = p.user_a
  JOIN te eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.a_lists_b AND p.b_lists_a
), lists AS (
  SELECT l.user_a, l.user_b,
         coalesce((SELECT list_sort(list(s.friend_id)) FROM shared s
                   WHERE s.user_a = l.user_a AND s.user_b = l.user_b), []::BIGINT[]) AS ids
  FROM listing l
)"""

# Saved result lines split by layout.
_SAVED = f"""
sp AS (
  SELECT layout, line,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS k,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS v
  FROM saved_results
), sp2 AS (
  SELECT *, string_split(k, ',') AS kp,
         CASE WHEN v = '' THEN []::VARCHAR[] ELSE string_split(v, ',') END AS ids,
         string_split(v, ',') AS sf
  FROM sp WHERE k IS NOT NULL
), sp3 AS (
  SELECT *,
    len(kp) = 2 AND {_decimal('kp[1]')} AND {_decimal('kp[2]')} AS pair_ok,
    len(list_filter(ids, lambda x: NOT {_decimal('x')})) = 0 AS ids_ok,
    {_decimal('k')} AND len(sf) = 5 AND regexp_full_match(sf[5], '-?[0-9]+(\\.0)?')
      AND TRY_CAST(regexp_extract(sf[5], '^(-?[0-9]+)', 1) AS INTEGER) IS NOT NULL AS summary_ok
  FROM sp2
), parsed AS (
  SELECT layout, line,
    CASE WHEN layout IN ('pair_list', 'pair_count') THEN CAST(kp[1] AS BIGINT) END AS user_a,
    CASE WHEN layout IN ('pair_list', 'pair_count') THEN CAST(kp[2] AS BIGINT) END AS user_b,
    CASE WHEN layout = 'pair_list' THEN list_transform(ids, lambda x: CAST(x AS BIGINT)) END AS mutual_friends,
    CASE WHEN layout = 'pair_count' THEN CAST(v AS BIGINT) END AS mutual_count,
    CASE WHEN layout = 'user_summary' THEN CAST(k AS BIGINT) END AS user_id,
    CASE WHEN layout = 'user_summary' THEN sf[1] END AS first_name,
    CASE WHEN layout = 'user_summary' THEN sf[2] END AS address,
    CASE WHEN layout = 'user_summary' THEN sf[3] END AS city,
    CASE WHEN layout = 'user_summary' THEN sf[4] END AS state,
    CASE WHEN layout = 'user_summary'
         THEN TRY_CAST(regexp_extract(sf[5], '^(-?[0-9]+)', 1) AS INTEGER) END AS min_friend_age
  FROM sp3
  WHERE (layout = 'pair_list' AND pair_ok AND ids_ok)
     OR (layout = 'pair_count' AND pair_ok AND {_decimal('v')})
     OR (layout = 'user_summary' AND summary_ok)
)"""

_AGE = ("CAST(floor(((year(DATE '2025-02-28') * 10000 + month(DATE '2025-02-28') * 100 + day(DATE '2025-02-28'))"
        " - (year(birth_date) * 10000 + month(birth_date) * 100 + day(birth_date))) / 10000.0) AS INTEGER)")

VALID_ADJACENCY_RECORDS_SQL = """
SELECT file_name, line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS fields
FROM adjacency_lines
WHERE len(string_split(regexp_replace(line, '\\t+$', ''), chr(9))) = 2
"""

VALID_PROFILE_RECORDS_SQL = """
SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS fields
FROM profile_lines
WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) = 10
"""

READ_ADJACENCY_SQL = f"""
WITH {_ADJ}
SELECT user_id,
       coalesce(list_sort(list(DISTINCT friend_id) FILTER (WHERE friend_id IS NOT NULL AND friend_id <> user_id)),
                []::BIGINT[]) AS friends
FROM (SELECT user_id, unnest(CASE WHEN len(friends) = 0 THEN [NULL::BIGINT] ELSE friends END) AS friend_id
      FROM adj_kept)
GROUP BY user_id
"""

ADJACENCY_IMPORT_JOB_SQL = READ_ADJACENCY_SQL

REJECTED_ADJACENCY_LINES_SQL = f"""
WITH {_ADJ}
SELECT file_name, line_no, line, reason FROM adj_checked WHERE reason IS NOT NULL
"""

FRIEND_EDGES_SQL = f"""
WITH {_ADJ}
SELECT user_id, friend_id FROM te
"""

READ_PROFILES_SQL = f"""
WITH {_PROF}
SELECT * FROM prof_kept
"""

REJECTED_PROFILE_LINES_SQL = f"""
WITH {_PROF}
SELECT file_name, line_no, line, reason FROM prof_checked WHERE reason IS NOT NULL
"""

DEDUPE_PROFILES_SQL = f"""
WITH {_PROF}
SELECT * FROM tp
"""

PROFILE_IMPORT_JOB_SQL = DEDUPE_PROFILES_SQL

MUTUAL_FRIENDS_JOB_SQL = f"""
WITH {_ADJ}, {_TEXT_PAIRS}
SELECT user_a, user_b,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || array_to_string(ids, ',') AS line,
       CAST(row_number() OVER (ORDER BY CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR)) AS BIGINT)
         AS position
FROM lists
"""

TOP_MUTUAL_PAIRS_JOB_SQL = f"""
WITH {_ADJ}, {_TEXT_PAIRS},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY len(ids) DESC, user_a, user_b) AS INTEGER) AS rank,
         user_a, user_b, CAST(len(ids) AS BIGINT) AS mutual_count
  FROM lists
)
SELECT rank, user_a, user_b, mutual_count,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || CAST(mutual_count AS VARCHAR) AS line
FROM ranked WHERE rank <= 10
"""

MUTUAL_FRIEND_PROFILES_JOB_SQL = f"""
WITH {_ADJ}, {_PROF}, {_TEXT_PAIRS},
prm AS (
  SELECT 1000::BIGINT AS a, coalesce((
    SELECT min(x.friend_id) FROM te x JOIN te y ON y.user_id = x.friend_id AND y.friend_id = x.user_id
    WHERE x.user_id = 1000), 1000)::BIGINT AS b
), answer AS (
  SELECT s.user_a, s.user_b, list(tp.first_name || ':' || tp.state ORDER BY s.friend_id) AS labels
  FROM shared s JOIN tp ON tp.user_id = s.friend_id, prm
  WHERE s.user_a = least(prm.a, prm.b) AND s.user_b = greatest(prm.a, prm.b)
  GROUP BY 1, 2
)
SELECT user_a, user_b, labels,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || '[' || array_to_string(labels, ',') || ']'
         AS line
FROM answer
"""

YOUNGEST_FRIEND_RANKING_JOB_SQL = f"""
WITH {_ADJ}, {_PROF},
youngest AS (
  SELECT te.user_id, min({_AGE}) AS min_friend_age
  FROM te JOIN tp ON tp.user_id = te.friend_id
  WHERE tp.birth_date IS NOT NULL
  GROUP BY te.user_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY y.min_friend_age DESC, y.user_id) AS INTEGER) AS rank,
         y.user_id, p.first_name, p.address, p.city, p.state, y.min_friend_age
  FROM youngest y JOIN tp p USING (user_id)
)
SELECT *, chr(9) || first_name || ',' || address || ',' || city || ',' || state || ','
          || CAST(min_friend_age AS VARCHAR) || '.0' AS line
FROM ranked WHERE rank <= 10
"""

READ_RESULTS_SQL = f"""
WITH {_SAVED}
SELECT layout, user_a, user_b, mutual_friends, mutual_count, user_id, first_name, address, city, state,
       min_friend_age
FROM parsed
"""

RANK_SAVED_COUNTS_SQL = f"""
WITH {_SAVED},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
         user_a, user_b, mutual_count
  FROM parsed WHERE layout = 'pair_count'
)
SELECT rank, user_a, user_b, mutual_count,
       CAST(user_a AS VARCHAR) || ',' || CAST(user_b AS VARCHAR) || chr(9) || CAST(mutual_count AS VARCHAR) AS line
FROM ranked WHERE rank <= 10
"""

RANK_SAVED_SUMMARIES_SQL = f"""
WITH {_SAVED},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY min_friend_age DESC, user_id, line) AS INTEGER) AS rank,
         user_id, first_name, address, city, state, min_friend_age
  FROM parsed WHERE layout = 'user_summary'
)
SELECT *, chr(9) || first_name || ',' || address || ',' || city || ',' || state || ','
          || CAST(min_friend_age AS VARCHAR) || '.0' AS line
FROM ranked WHERE rank <= 10
"""

LABEL_SAVED_PAIRS_SQL = f"""
WITH {_SAVED}, {_PROF},
ids AS (
  SELECT DISTINCT user_a, user_b, friend_id
  FROM (SELECT user_a, user_b, unnest(mutual_friends) AS friend_id FROM parsed WHERE layout = 'pair_list')
)
SELECT i.user_a, i.user_b, list(tp.first_name || ':' || tp.state ORDER BY i.friend_id) AS labels
FROM ids i JOIN tp ON tp.user_id = i.friend_id
GROUP BY 1, 2
"""

WRITE_RESULTS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, friend_id FROM friend_links
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
), listing AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a
  FROM e GROUP BY 1, 2
), counts AS (
  SELECT p.user_a, p.user_b, count(*) AS n
  FROM listing p
  JOIN e ea ON ea.user_id = p.user_a
  JOIN e eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
  WHERE p.a_lists_b AND p.b_lists_a
  GROUP BY 1, 2
)
SELECT l.user_a, l.user_b,
       CAST(l.user_a AS VARCHAR) || ',' || CAST(l.user_b AS VARCHAR) || chr(9) || CAST(coalesce(c.n, 0) AS VARCHAR)
         AS line
FROM listing l LEFT JOIN counts c USING (user_a, user_b)
"""

TEXT_INPUTS_EXPORT_JOB_SQL = """
WITH lists AS (
  SELECT user_id, list_sort(list(DISTINCT friend_id)) AS friends FROM friend_links
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
  GROUP BY user_id
), cur AS (
  SELECT * FROM members QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)
SELECT 'adjacency' AS folder, user_id,
       CAST(user_id AS VARCHAR) || chr(9) || array_to_string(friends, ',') AS line
FROM lists
UNION ALL
SELECT 'userdata', user_id, CAST(user_id AS VARCHAR) || ',' || array_to_string(list_transform(
         [first_name, field_2, address, city, state, field_6, field_7, field_8],
         lambda f: regexp_replace(coalesce(f, ''), '[,\\n\\r]', ' ', 'g')), ',')
       || ',' || coalesce(strftime(birth_date, '%-m/%-d/%Y'), '')
FROM cur
"""
