"""Reference SQL of the reports in :mod:`friendgraph.plans.reports`.

Each constant states in plain DuckDB SQL, over the input tables as views
(``friend_links``, ``members``, ``pair_requests``), what one report returns.
The SQL works edge by edge with self-joins and shares no logic with the
Spark operators, so the tests compare two independent derivations.
"""

# Distinct directed edges, current profiles and labels, shared by the queries below.
_EDGES = """
e AS (
  SELECT DISTINCT user_id, friend_id FROM friend_links
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
)"""

_LISTINGS = """
listing AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
         bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a
  FROM e GROUP BY 1, 2
)"""

_SHARED = """
both_ways AS (
  SELECT user_a, user_b FROM listing WHERE a_lists_b AND b_lists_a
), shared AS (
  SELECT p.user_a, p.user_b, ea.friend_id
  FROM both_ways p
  JOIN e ea ON ea.user_id = p.user_a
  JOIN e eb ON eb.user_id = p.user_b AND eb.friend_id = ea.friend_id
)"""

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM members
  ) WHERE rn = 1
), lab AS (
  SELECT user_id AS friend_id, coalesce(first_name, '') || ':' || coalesce(state, '') AS label FROM cur
)"""

_AGE = "CAST(floor(((year(DATE '2025-02-28') * 10000 + month(DATE '2025-02-28') * 100 + day(DATE '2025-02-28'))" \
       " - (year(birth_date) * 10000 + month(birth_date) * 100 + day(birth_date))) / 10000.0) AS INTEGER)"

_DEFAULT_PAIR = """
prm AS (
  SELECT 1000::BIGINT AS a, coalesce((
    SELECT min(x.friend_id) FROM e x JOIN e y ON y.user_id = x.friend_id AND y.friend_id = x.user_id
    WHERE x.user_id = 1000), 1000)::BIGINT AS b
)"""

BUILD_ADJACENCY_SQL = f"""
WITH {_EDGES}
SELECT user_id, list_sort(list(friend_id)) AS friends FROM e GROUP BY user_id
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {_EDGES},
outd AS (SELECT user_id, count(*) AS d FROM e GROUP BY user_id),
ind AS (SELECT friend_id, count(*) AS d FROM e GROUP BY friend_id)
SELECT 'out' AS direction, d AS degree, count(*) AS users FROM outd GROUP BY d
UNION ALL
SELECT 'in' AS direction, d AS degree, count(*) AS users FROM ind GROUP BY d
"""

RECIPROCITY_BY_CHANNEL_SQL = """
WITH l AS (
  SELECT DISTINCT user_id, friend_id, channel FROM friend_links
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
)
SELECT channel, count(*) AS listings,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM l r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)) AS returned,
       returned / listings AS returned_share
FROM l GROUP BY channel
"""

FRIEND_PAIRS_SQL = f"""
WITH {_EDGES}
SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b FROM e
"""

PAIR_FRIEND_LISTS_SQL = f"""
WITH {_EDGES}, {_LISTINGS},
adj AS (SELECT user_id, list_sort(list(friend_id)) AS friends FROM e GROUP BY user_id)
SELECT l.user_a, l.user_b,
       CASE WHEN l.a_lists_b THEN aa.friends END AS friends_a,
       CASE WHEN l.b_lists_a THEN ab.friends END AS friends_b
FROM listing l
LEFT JOIN adj aa ON aa.user_id = l.user_a
LEFT JOIN adj ab ON ab.user_id = l.user_b
"""

ONE_SIDED_PAIRS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}
SELECT user_a, user_b, CASE WHEN a_lists_b THEN user_a ELSE user_b END AS lister
FROM listing WHERE a_lists_b <> b_lists_a
"""

MUTUAL_FRIENDS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED},
lists AS (SELECT user_a, user_b, list_sort(list(friend_id)) AS ids FROM shared GROUP BY 1, 2)
SELECT l.user_a, l.user_b, coalesce(s.ids, []::BIGINT[]) AS mutual_friends
FROM listing l LEFT JOIN lists s USING (user_a, user_b)
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED},
counts AS (SELECT user_a, user_b, count(*) AS n FROM shared GROUP BY 1, 2)
SELECT l.user_a, l.user_b, coalesce(c.n, 0)::BIGINT AS mutual_count
FROM listing l LEFT JOIN counts c USING (user_a, user_b)
"""

TOP_MUTUAL_PAIRS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED},
counts AS (SELECT user_a, user_b, count(*) AS n FROM shared GROUP BY 1, 2),
total AS (
  SELECT l.user_a, l.user_b, coalesce(c.n, 0)::BIGINT AS mutual_count
  FROM listing l LEFT JOIN counts c USING (user_a, user_b)
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank, *
  FROM total
)
SELECT rank, user_a, user_b, mutual_count FROM ranked WHERE rank <= 10
"""

ORDER_PAIRS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED},
lists AS (SELECT user_a, user_b, list_sort(list(friend_id)) AS ids FROM shared GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY CAST(l.user_a AS VARCHAR) || ',' || CAST(l.user_b AS VARCHAR)) AS BIGINT)
         AS position,
       l.user_a, l.user_b, coalesce(s.ids, []::BIGINT[]) AS mutual_friends
FROM listing l LEFT JOIN lists s USING (user_a, user_b)
"""

TRIANGLE_COUNT_SQL = f"""
WITH {_EDGES},
m AS (SELECT x.user_id AS u, x.friend_id AS v FROM e x JOIN e y ON y.user_id = x.friend_id AND y.friend_id = x.user_id)
SELECT count(*)::BIGINT AS triangles
FROM m m1 JOIN m m2 ON m2.u = m1.v JOIN m m3 ON m3.u = m2.v AND m3.v = m1.u
WHERE m1.u < m1.v AND m1.v < m2.v
"""

PAIR_MUTUAL_FRIENDS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED}, {_DEFAULT_PAIR},
lists AS (SELECT user_a, user_b, list_sort(list(friend_id)) AS ids FROM shared GROUP BY 1, 2)
SELECT l.user_a, l.user_b, coalesce(s.ids, []::BIGINT[]) AS mutual_friends
FROM listing l LEFT JOIN lists s USING (user_a, user_b), prm
WHERE l.user_a = least(prm.a, prm.b) AND l.user_b = greatest(prm.a, prm.b)
"""

MUTUAL_FRIEND_LOOKUP_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED}, {_CURRENT}
SELECT s.user_a, s.user_b, s.friend_id, lab.label FROM shared s JOIN lab USING (friend_id)
"""

COLLECT_LABELS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED}, {_CURRENT}
SELECT s.user_a, s.user_b, list(lab.label ORDER BY s.friend_id) AS labels
FROM shared s JOIN lab USING (friend_id) GROUP BY 1, 2
"""

MUTUAL_FRIEND_PROFILES_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED}, {_CURRENT}, {_DEFAULT_PAIR}
SELECT s.user_a, s.user_b, list(lab.label ORDER BY s.friend_id) AS labels
FROM shared s JOIN lab USING (friend_id), prm
WHERE s.user_a = least(prm.a, prm.b) AND s.user_b = greatest(prm.a, prm.b)
GROUP BY 1, 2
"""

MUTUAL_FRIEND_PROFILES_REQUESTS_SQL = f"""
WITH {_EDGES}, {_LISTINGS}, {_SHARED}, {_CURRENT},
answers AS (
  SELECT s.user_a, s.user_b, list(lab.label ORDER BY s.friend_id) AS labels
  FROM shared s JOIN lab USING (friend_id) GROUP BY 1, 2
)
SELECT r.request_id, r.user_a, r.user_b, coalesce(a.labels, []::VARCHAR[]) AS labels
FROM pair_requests r
LEFT JOIN answers a
  ON r.user_b IS NOT NULL
 AND a.user_a = least(r.user_a, r.user_b) AND a.user_b = greatest(r.user_a, r.user_b)
"""

CURRENT_PROFILES_SQL = f"""
WITH {_CURRENT}
SELECT user_id, first_name, field_2, address, city, state, field_6, field_7, field_8, birth_date, updated_at FROM cur
"""

PROJECT_PROFILES_SQL = f"""
WITH {_CURRENT}
SELECT user_id, coalesce(first_name, '') || ':' || coalesce(state, '') AS label,
       first_name, address, city, state, birth_date
FROM cur
"""

USER_AGES_SQL = f"""
WITH {_CURRENT}
SELECT user_id, {_AGE} AS age FROM cur
"""

FRIEND_AGES_SQL = f"""
WITH {_EDGES}, {_CURRENT}
SELECT e.user_id, e.friend_id, {_AGE} AS age
FROM e JOIN cur ON cur.user_id = e.friend_id
WHERE cur.birth_date IS NOT NULL
"""

_MIN_AGE = f"""
fa AS (
  SELECT e.user_id, {_AGE} AS age
  FROM e JOIN cur ON cur.user_id = e.friend_id WHERE cur.birth_date IS NOT NULL
), youngest AS (SELECT user_id, min(age) AS min_friend_age FROM fa GROUP BY 1)"""

MIN_FRIEND_AGE_SQL = f"""
WITH {_EDGES}, {_CURRENT}, {_MIN_AGE}
SELECT user_id, min_friend_age FROM youngest
"""

USERS_WITH_FRIENDS_SQL = f"""
WITH {_EDGES}, {_CURRENT}, {_MIN_AGE}
SELECT y.user_id, c.first_name, c.address, c.city, c.state, y.min_friend_age
FROM youngest y JOIN cur c USING (user_id)
"""

TOP_USERS_BY_YOUNGEST_FRIEND_SQL = f"""
WITH {_EDGES}, {_CURRENT}, {_MIN_AGE},
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY y.min_friend_age DESC, y.user_id) AS INTEGER) AS rank,
         y.user_id, c.first_name, c.address, c.city, c.state, y.min_friend_age
  FROM youngest y JOIN cur c USING (user_id)
)
SELECT * FROM ranked WHERE rank <= 10
"""

FRIENDSHIP_PERIODS_SQL = """
WITH ended AS (
  SELECT DISTINCT l.user_id, l.friend_id, l.linked_at,
         (SELECT min(r.removed_at) FROM friend_removals r
          WHERE r.user_id = l.user_id AND r.friend_id = l.friend_id AND r.removed_at >= l.linked_at) AS listed_until
  FROM friend_links l
  WHERE l.friend_id IS NOT NULL AND l.friend_id <> l.user_id
)
SELECT user_id, friend_id, min(linked_at) AS listed_from, listed_until
FROM ended
GROUP BY user_id, friend_id, listed_until
HAVING listed_until IS NULL OR min(linked_at) < listed_until
"""

CURRENT_FRIENDS_SQL = """
WITH listed AS (
  SELECT user_id, friend_id, max(linked_at) AS linked_at FROM friend_links
  WHERE friend_id IS NOT NULL AND friend_id <> user_id
  GROUP BY user_id, friend_id
)
SELECT user_id, list(friend_id ORDER BY friend_id) AS friends
FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM friend_removals r
                  WHERE r.user_id = l.user_id AND r.friend_id = l.friend_id AND r.removed_at >= l.linked_at)
GROUP BY user_id
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_EDGES},
shared AS (
  SELECT a.user_id, b.user_id AS suggested_id, count(*) AS shared_count
  FROM e a JOIN e b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
  GROUP BY 1, 2
), connected AS (
  SELECT user_id, friend_id AS suggested_id FROM e UNION SELECT friend_id, user_id FROM e
), ranked AS (
  SELECT user_id, suggested_id, shared_count,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, suggested_id) AS INTEGER) AS rank
  FROM shared ANTI JOIN connected USING (user_id, suggested_id)
)
SELECT user_id, rank, suggested_id, shared_count FROM ranked WHERE rank <= 10
"""

SHARED_FRIEND_PERIODS_SQL = f"""
WITH p AS ({FRIENDSHIP_PERIODS_SQL}),
shared AS (
  SELECT ab.user_id AS user_a, ab.friend_id AS user_b, af.friend_id,
         greatest(ab.listed_from, ba.listed_from, af.listed_from, bf.listed_from) AS shared_from,
         least(ab.listed_until, ba.listed_until, af.listed_until, bf.listed_until) AS shared_until
  FROM p ab
  JOIN p ba ON ba.user_id = ab.friend_id AND ba.friend_id = ab.user_id
  JOIN p af ON af.user_id = ab.user_id
  JOIN p bf ON bf.user_id = ab.friend_id AND bf.friend_id = af.friend_id
  WHERE ab.user_id < ab.friend_id
)
SELECT * FROM shared WHERE shared_until IS NULL OR shared_from < shared_until
"""

FRIENDSHIP_RETENTION_SQL = f"""
WITH p AS ({FRIENDSHIP_PERIODS_SQL}),
months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT CAST(date_trunc('month', listed_from) AS DATE) AS listed_month, month, count(*) AS listed,
       count(*) FILTER (WHERE listed_until IS NULL OR listed_until >= month + INTERVAL 1 MONTH) AS remaining
FROM p JOIN months ON month >= date_trunc('month', listed_from)
GROUP BY 1, 2
"""

STATE_CONNECTEDNESS_SQL = f"""
WITH located AS (
  SELECT user_id, lower(trim(state)) AS state FROM ({CURRENT_PROFILES_SQL}) WHERE trim(state) <> ''
),
sizes AS (SELECT state, count(*) AS n FROM located GROUP BY state),
counts AS (
  SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b, count(*) AS friendships
  FROM ({FRIEND_PAIRS_SQL}) p
  JOIN located a ON a.user_id = p.user_a
  JOIN located b ON b.user_id = p.user_b
  GROUP BY 1, 2
)
SELECT state_a, state_b, friendships,
       friendships / CASE WHEN state_a = state_b THEN a.n * (a.n - 1) / 2.0 ELSE CAST(a.n * b.n AS DOUBLE) END AS connectedness
FROM counts JOIN sizes a ON a.state = state_a JOIN sizes b ON b.state = state_b
"""
