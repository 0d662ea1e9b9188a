"""DuckDB SQL equivalents of some of the queries, using the same table names."""

EXACT_DUPLICATES = r"""
with texts as (
    select doc_id, length(coalesce(text, '')) as n_chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
    from documents
)
select doc_id, first(doc_id) over ranked as keep_id,
    count(*) over (partition by text_sha256) as group_size,
    row_number() over ranked = 1 as kept, text_sha256
from texts
window ranked as (partition by text_sha256 order by n_chars desc, doc_id)
"""

BENCHMARK_OVERLAP = r"""
with texts as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select true as is_item, item_id as id, text from benchmark
        union all select false, doc_id, text from documents)
), windows as (
    select id::varchar as item, least(len(words), 10) as n, unnest([
        array_to_string(words[i : i + 9], ' ') for i in range(1, greatest(len(words) - 8, 2))
    ]) as phrase
    from texts where is_item and len(words) > 0
), probes as (
    select id, n, unnest(range(1, len(words) - n + 2)) as start, unnest([
        array_to_string(words[i : i + n - 1], ' ') for i in range(1, len(words) - n + 2)
    ]) as phrase
    from texts, (select distinct n from windows) where not is_item
), hits as (
    select id, item, unnest(range(start, start + n)) as word_no
    from probes join windows using (n, phrase)
), found as (
    select id, count(distinct word_no) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from hits group by id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(items, '')) as items_sha256,
    items is not null as contaminated
from texts left join found using (id) where not is_item
"""

NEAR_DUPLICATES = r"""
with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[i : i + 2], ' ') for i in range(1, greatest(len(words) - 1, 2))
    ]) as shingle
    from texts where len(words) > 0
), sized as (
    select *, count(*) over (partition by doc_id) as n from shingles
), links as materialized (
    select a.doc_id, b.doc_id as other
    from sized a join sized b using (shingle)
    group by a.doc_id, b.doc_id, a.n, b.n
    having 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached as (
    select doc_id, doc_id as other from documents
    union
    select reached.doc_id, links.other from reached join links on reached.other = links.doc_id
), counted as (
    select doc_id, count(*) as n_links from links where doc_id != other group by doc_id
)
select doc_id, coalesce(any_value(n), 0) as n_shingles, min(other) as component_id,
    coalesce(any_value(n_links), 0) as n_links
from reached left join (select distinct doc_id, n from sized) using (doc_id)
    left join counted using (doc_id)
group by doc_id
"""
