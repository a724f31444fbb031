"""DuckDB SQL for the parts of the corpus queries that SQL can state; the tests compare the two."""

_WORD = r"[^\x20\x09-\x0D]+"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
# CRC-32 of the decimal id, bit by bit with the reflected polynomial.
_ID_CRC_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::bigint >> place) & 1 for place in range(8)] for digit in string_split(doc_id::text, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295))"""

UNIGRAM_SCORES_SQL = f"""
with tokens as (
    select doc_id, {_ID_CRC_SQL} % 7 = 2 as held_out,
        unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD}'), '')) as token
    from documents),
counts as (select token, count(*) as c from tokens where not held_out group by token),
totals as (select coalesce(sum(c), 0)::bigint as n, count(*) as v from counts)
select doc_id, held_out, count(*) as n_tokens, count(c) as n_known, n as train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) as base_score
from tokens left join counts using (token), totals
group by doc_id, held_out, n
"""

TEXT_METRICS_SQL = f"""
with split as (
    select doc_id, coalesce(text, '') as text, regexp_extract_all(coalesce(text, ''), '{_WORD}') as words,
        [line for line in string_split(coalesce(text, ''), chr(10)) if regexp_matches(line, '{_WORD}')] as lines
    from documents),
windows as (
    select doc_id, unnest(range(1, len(words) - 6)) as place,
        unnest([array_to_string(words[start:start + 7], ' ') for start in range(1, len(words) - 6)]) as passage
    from split),
repeated as (from windows qualify count(*) over (partition by doc_id, passage) > 1),
covered as (
    select doc_id, count(distinct word) as n from (select doc_id, unnest(range(place, place + 8)) as word from repeated)
    group by doc_id)
select doc_id, len(words) as n_words, coalesce(length(array_to_string(words, '')), 0) as word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words,
    n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed
from split left join covered using (doc_id)
"""
