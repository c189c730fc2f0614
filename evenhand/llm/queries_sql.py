"""Brute-force (all-pairs) DuckDB reference SQL for the two deduplication queries."""

_REACHABILITY_CTE = """reach(node, label) AS (
    SELECT node, node FROM nodes
    UNION SELECT links.other, label FROM reach JOIN links USING (node) WHERE label < links.other
), components AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)"""

DOCUMENT_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS node, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), nodes AS MATERIALIZED (
    SELECT node, count(shingle) AS n FROM split LEFT JOIN shingles USING (node) GROUP BY node
), links AS MATERIALIZED (
    SELECT pairs.node, other FROM (
        SELECT a.node, b.node AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) pairs JOIN nodes a ON a.node = pairs.node JOIN nodes b ON b.node = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), {_REACHABILITY_CTE}
SELECT node AS doc_id, n AS n_shingles, component_id FROM nodes JOIN components USING (node)
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS node, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
      AND len([x FOR x IN vector IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.node <> b.node AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_REACHABILITY_CTE}
SELECT node AS vec_id, count(other) AS n_links, component_id, node = component_id AS kept
FROM components LEFT JOIN links USING (node) GROUP BY node, component_id
"""
