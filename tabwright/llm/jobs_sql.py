"""DuckDB reference queries that give the expected output of the exact corpus jobs."""

URL_VERDICTS = """
with rules(verdict, host, path) as (
    values ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), urls as (
    select row_number() over () as row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, u.host, u.path, r.host || r.path as rule, coalesce(r.verdict, 'allow') as verdict
from urls u
left join rules r on ends_with('.' || u.host, '.' || r.host) and starts_with(u.path, r.path)
qualify row_number() over (partition by row_no order by length(r.host || r.path) desc) = 1
"""

SIMILAR_DOCUMENTS = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as w
    from documents
), places as (
    select doc_id, len(w) as n, unnest(w) as word, generate_subscripts(w, 1) as place from words
), shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over onward, lead(word, 2) over onward) as shingle
    from places
    window onward as (partition by doc_id order by place)
    qualify place <= greatest(n - 2, 1)
), sizes as (
    select doc_id, count(*) as n from shingles group by doc_id
), shared as (
    select a.doc_id, b.doc_id as other, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by all
), links as (
    select s.doc_id, other
    from shared s join sizes a on a.doc_id = s.doc_id join sizes b on b.doc_id = other
    where 100 * s.n >= 90 * (a.n + b.n - s.n)
), reach(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select r.doc_id, l.other from reach r join links l on l.doc_id = r.other
)
select doc_id, coalesce(n, 0) as n_shingles,
    (select min(other) from reach r where r.doc_id = d.doc_id) as component_id,
    (select count(*) from links l where l.doc_id = d.doc_id) as n_links
from documents d left join sizes using (doc_id)
"""

_LOWERED_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS = f"""
with docs as (
    select row_number() over () as row_no, doc_id, {_ALPHANUMERIC_WORDS} as w from documents
), items as (
    select item_id::varchar as item_id, {_ALPHANUMERIC_WORDS} as w, least(len(w), 10) as width from benchmark
), windows as (
    select distinct item_id, width,
        unnest([array_to_string(w[i:i + width - 1], ' ') for i in range(1, len(w) - width + 2)]) as passage
    from items where width > 0
), passages as (
    select row_no, unnest(range(1, len(w) - width + 2)) as place,
        unnest([array_to_string(w[i:i + width - 1], ' ') for i in range(1, len(w) - width + 2)]) as passage
    from docs, (select distinct width from windows)
), hits as (
    select row_no, count(distinct word_no) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as item_ids
    from (select *, unnest(range(place, place + width)) as word_no from passages join windows using (passage))
    group by row_no
)
select doc_id, len(w) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(item_ids, '')) as items_sha256, hits.n_hit is not null as contaminated
from docs left join hits using (row_no)
"""

COLLOCATIONS = rf"""
with pieces as (
    select lang, regexp_extract_all(piece, '[^\x20\x09]+') as w
    from (
        select coalesce(lang, 'und') as lang,
            unnest(regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')) as piece
        from documents)
), counts as (
    select lang, words, count(*) as f
    from (
        select lang, unnest([w[i:i + k - 1] for i in range(1, len(w) - k + 2)]) as words from pieces, range(1, 5) t(k))
    group by all
), totals as (
    select lang, sum(len(w))::bigint as n from pieces group by lang
), candidates as (
    select lang, words, array_to_string(words, ' ') as phrase, f as a from counts where len(words) > 1 and f >= 30
), cuts as (
    select c.lang, phrase, a, l.f as l, r.f as r, (2000000::hugeint * a // (l.f + r.f))::bigint as score
    from (select *, unnest(range(1, len(words))) as k from candidates) c
    join counts l on l.lang = c.lang and l.words = c.words[:k]
    join counts r on r.lang = c.lang and r.words = c.words[k + 1:]
    qualify row_number() over (partition by c.lang, phrase order by score, k) = 1
)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
    phrase, a, l, r, n, score
from cuts c join totals using (lang)
where not exists (
    select 1 from candidates longer
    where longer.lang = c.lang and longer.phrase != c.phrase and 100 * longer.a >= 80 * c.a
        and contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
qualify rank <= 2000
"""

DOCUMENT_LEAF_HASH = """sha256(array_to_string(
    [coalesce(strlen(v) || ':' || v, '-') for v in [doc_id::varchar, source, lang, n_chars::varchar, text]], ''))"""

# Each node lists the documents in its subtree, with the left and right sibling digests accumulated so far.
_TREE_LEVELS = """
    select * from {bottom}
    union all
    select tree, rank // 8, (any_value(n_nodes) + 7) // 8, sha256(string_agg(digest, '' order by rank)), flatten(list(
        [struct_update(doc, steps := list_append(doc.steps, [coalesce(before, ''), coalesce(after, '')]))
            for doc in docs]))
    from (
        select *, string_agg(digest, '') over (run rows between unbounded preceding and 1 preceding) as before,
            string_agg(digest, '') over (run rows between 1 following and unbounded following) as after
        from {name} where n_nodes > 1 window run as (partition by tree, rank // 8 order by rank))
    group by 1, 2
"""

DOCUMENT_PROOFS = f"""
with recursive leaves as (
    select lang as tree, row_number() over (partition by lang order by doc_id nulls first, leaf) - 1 as rank,
        count(*) over (partition by lang) as n_nodes, leaf as digest,
        [{{doc_id: doc_id, leaf: leaf, subroot: '', steps: []::varchar[][]}}] as docs
    from (select *, {DOCUMENT_LEAF_HASH} as leaf from documents)
), languages as ({_TREE_LEVELS.format(bottom="leaves", name="languages")}
), subroots as (
    select 0 as tree, row_number() over (order by l.tree nulls first) - 1 as rank, count(*) over () as n_nodes, digest,
        [struct_update(doc, subroot := digest) for doc in docs] as docs
    from languages l where l.n_nodes = 1
), corpus as ({_TREE_LEVELS.format(bottom="subroots", name="corpus")})
select doc.doc_id, doc.leaf, doc.subroot, root, doc.steps
from (select digest as root, unnest(docs) as doc from corpus where n_nodes = 1)
"""

DOCUMENT_MANIFEST_DIGESTS = f"""
select doc_id, leaf, subroot, root, sha256(coalesce(array_to_string(flatten(steps), ''), '')) as proof_sha256
from ({DOCUMENT_PROOFS})
"""
