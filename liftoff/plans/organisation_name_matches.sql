-- uses: launches_typed
, n AS (SELECT operator AS n FROM launches_typed UNION ALL SELECT operator FROM rockets UNION ALL SELECT operator FROM launch_sites
  UNION ALL SELECT operator_owner FROM satellites UNION ALL SELECT contractor FROM satellites UNION ALL SELECT customer FROM launch_bookings),
u AS (SELECT lower(regexp_replace(regexp_replace(n, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name, count(*) AS uses FROM n GROUP BY 1),
-- every character as one of a fixed width, so that the distance counts characters
w AS (SELECT name, uses, list_transform(string_split(name, ''), lambda x: unicode(x)) AS cs FROM u WHERE name <> ''),
letters AS (SELECT c, chr((33 + row_number() OVER (ORDER BY c))::INT) AS k FROM (SELECT DISTINCT unnest(cs) AS c FROM w)),
m AS (SELECT map_from_entries(list((c, k))) AS ks FROM letters),
t AS (SELECT name, uses, array_to_string(list_transform(cs, lambda x: ks[x]), '') AS plain FROM w, m)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.plain, b.plain)::INT AS distance, a.uses AS uses_a, b.uses AS uses_b
FROM t a JOIN t b ON a.name < b.name AND levenshtein(a.plain, b.plain) <= 2
