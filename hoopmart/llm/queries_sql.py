"""DuckDB versions of the reports that can be fully expressed in SQL. Assumes unique ids."""

_WHITESPACE_TOKENS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _positions_sql(array_expr: str) -> str:
    """Build SQL that explodes ``array_expr`` per document, with a 1-based position in ``place``."""
    subquery = f"(select doc_id, {array_expr} as items from documents)"
    return f"select doc_id, unnest(items) item, generate_subscripts(items, 1) place from {subquery}"


def _windows_sql(length: int) -> str:
    """Build SQL for each document's sliding windows of ``length`` items in ``positions``."""
    return f"""select doc_id, place, string_agg(item, ' ') over ahead as content from positions
    window ahead as (
        partition by doc_id order by place rows between current row and {length - 1} following
    )
    qualify count(*) over ahead = {length}"""


def _covered_positions_sql(length: int | str) -> str:
    """Build SQL for the distinct positions covered by any window in ``repeats``."""
    return f"select distinct doc_id, unnest(range(place, place + {length})) as place from repeats"


REPEATED_BYTES = f"""
with positions as ({_positions_sql("regexp_extract_all(hex(coalesce(text, '')), '..')")}),
repeats as (
    from ({_windows_sql(100)})
    qualify row_number() over (partition by content order by doc_id, place) > 1
),
marked as (
    select doc_id, place, item, covered.place is not null as gone,
        gone and not lag(gone, 1, false) over (partition by doc_id order by place) as opens
    from positions left join ({_covered_positions_sql(100)}) as covered using (doc_id, place)
)
select doc_id, count(item) as n_bytes, count(*) filter (gone) as n_removed,
    count(*) filter (opens) as n_spans,
    sha256(unhex(coalesce(string_agg(item, '' order by place) filter (not gone), ''))) kept_sha256
from documents left join marked using (doc_id)
group by doc_id
"""

REPEATED_PASSAGES = f"""
with positions as ({_positions_sql(_WHITESPACE_TOKENS_SQL)}),
repeats as (from ({_windows_sql(35)}) qualify count(*) over (partition by content) > 1),
marked as (
    select doc_id, place, item, covered.place is not null as gone
    from positions left join ({_covered_positions_sql(35)}) as covered using (doc_id, place)
)
select doc_id, count(item) as n_words, count(*) filter (gone) as n_removed,
    sha256(coalesce(string_agg(item, ' ' order by place) filter (not gone), '')) as kept_sha256
from documents left join marked using (doc_id)
group by doc_id
"""

DOCUMENT_QUALITY = rf"""
with positions as ({_positions_sql(_WHITESPACE_TOKENS_SQL)}),
repeats as (from ({_windows_sql(5)}) qualify count(*) over (partition by doc_id, content) > 1),
texts as (
    select doc_id, coalesce(text, '') as whole, {_WHITESPACE_TOKENS_SQL} as words,
        [l for l in string_split(whole, chr(10)) if regexp_matches(l, '[^\x20\x09-\x0D]')] as lines
    from documents
)
select doc_id, len(words) as n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(repeated, 0) as n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed,
    not base_failed and 10 * n_symbols <= n_words and 2 * n_dup_lines <= len(lines)
        and word_chars between 2 * n_words and 20 * n_words
        and 2 * len(regexp_extract_all(whole, '\p{{Lu}}')) <= word_chars as kept
from texts
left join (select doc_id, count(*) as repeated from ({_covered_positions_sql(5)}) group by doc_id) using (doc_id)
"""

BENCHMARK_OVERLAP = f"""
with positions as ({_positions_sql(_NORMALIZED_TOKENS_SQL)}),
items as (select item_id, {_NORMALIZED_TOKENS_SQL} as words, least(len(words), 13) as size from benchmark),
sought as (
    select item_id, size,
        unnest([words[start : start + size - 1] for start in range(1, len(words) - size + 2)]) part
    from items where size > 0
),
suffixes as (
    select doc_id, place, item, list(item) over (
        partition by doc_id order by place rows between current row and 12 following
    ) as ahead
    from positions
),
repeats as (from suffixes join sought on item = part[1] where ahead[:size] = part),
hits as (select doc_id, count(*) as hit from ({_covered_positions_sql("size")}) group by doc_id),
found as (select doc_id, list_sort(list(distinct item_id::varchar)) ids from repeats group by all)
select doc_id, len({_NORMALIZED_TOKENS_SQL}) as n_words, coalesce(hit, 0) as n_hit,
    coalesce(len(ids), 0) as n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256,
    n_hit > 0 and 20 * n_hit >= n_words as contaminated
from documents left join hits using (doc_id) left join found using (doc_id)
"""
