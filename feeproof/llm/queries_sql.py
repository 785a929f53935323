"""Brute-force DuckDB implementations of the corpus queries that can be fully expressed in SQL."""

REPEATED_PASSAGES_SQL = """
    WITH docs AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
    places AS (
        SELECT doc_id, unnest([{'place': n, 'string': data[n : n + 49]} FOR n IN range(1, octet_length(data) + 1)],
                              recursive := true)
        FROM docs),
    starts AS (
        SELECT *, octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats FROM places),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM starts),
    runs AS (
        SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
    SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
           sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
    FROM docs LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                          '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[n : n + 4], ' ')
                                        FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM docs WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
