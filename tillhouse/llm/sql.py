"""Brute-force DuckDB reference queries that compute the exact results of corpus jobs."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 4, least(len(words), 1))),
            lambda start: array_to_string(words[start + 1:start + 5], ' '))) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
    SELECT doc_id, len(shingles) AS n_shingles,
           (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets"""

LICENSE_PHRASES = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
    phrases (label, phrase) AS (
        VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
               ('cc-by-nc', ['cc', 'by', 'nc'])),
    places AS (
        SELECT doc_id, label,
               unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase)) AS place
        FROM texts JOIN phrases ON list_has_all(words, phrase))
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words"""
