"""DuckDB reference SQL for the text queries."""

from threadlens.queries.threads_sql import DISTINCT_COMMENTS

# Character classes in RE2 syntax, which lacks Unicode's derived properties. Upper and lower case
# are the letter categories plus the cased numerals, circled letters and modifier letters.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
_UPPERCASE_CHARS = r"\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}"
_LOWERCASE_CHARS = (
    r"\p{Ll}\x{AA}\x{BA}\x{2B0}-\x{2B8}\x{2170}-\x{217F}\x{24D0}-\x{24E9}"
)
_TITLECASE_CHARS = r"\p{Lt}"

_WORDS = f"regexp_extract_all(body, '[^{_WHITESPACE_CHARS}]+')"
NORMALIZED_WORDS = f"""list_filter(
    list_transform({_WORDS}, lambda w: lower(
        regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
    )),
    lambda w: w <> ''
)"""


def _strip_urls_sql(text_expr: str) -> str:
    return rf"regexp_replace(coalesce({text_expr}, ''), '[^\n]http[^{_WHITESPACE_CHARS}]+', ' ', 'g')"


def _count(char_class: str) -> str:
    return f"len(regexp_extract_all(body, '[{char_class}]'))"


def build_cleaned_texts_sql(comments_sql: str) -> str:
    """Build a query that selects ``name`` and the cleaned ``body`` from ``comments_sql``."""
    body_expr = _strip_urls_sql("nullif(body, '[deleted]')")
    return f"SELECT name, {body_expr} AS body FROM ({comments_sql})"


def build_text_features_sql(texts_sql: str) -> str:
    """Build a query that adds the 19 text features to ``texts_sql``, given its cleaned ``body``."""
    return rf"""
WITH split AS (
    SELECT *, {_WORDS} AS words, (SELECT list(word) FROM stop_words) AS listed FROM ({texts_sql})
)
SELECT * EXCLUDE (words, listed), length(body) AS body_char_count, len(words) AS body_num_words,
       {_count(_UPPERCASE_CHARS)} AS capitals,
       {_count(_UPPERCASE_CHARS)} / greatest(length(body), 1) AS caps_vs_length,
       {_count("!")} AS num_exclamation_marks, {_count("?")} AS num_question_marks,
       {_count(".,;:")} AS num_punctuation, {_count("*&$%/:;")} AS num_symbols,
       len(list_distinct(words)) AS num_unique_words,
       regexp_matches(body, '&[^\n]*;')::INTEGER AS contains_html,
       len(list_distinct(words)) / greatest(len(words), 1) AS words_vs_unique,
       length(body) / (len(words) + 1) AS word_density,
       {_count("[:punct:]")} AS punctuation_count,
       len(list_filter(words, lambda w:
           regexp_matches(w, '[{_UPPERCASE_CHARS}]') AND NOT regexp_matches(w, '[{_LOWERCASE_CHARS}{_TITLECASE_CHARS}]')
       )) AS upper_case_word_count,
       len(list_filter(words, lambda w: list_contains(listed, lower(w)))) AS stopword_count,
       len(list_filter(words, lambda w:
           regexp_matches(w, '[{_UPPERCASE_CHARS}{_TITLECASE_CHARS}]')
           AND NOT regexp_matches(w, '[{_UPPERCASE_CHARS}{_LOWERCASE_CHARS}{_TITLECASE_CHARS}][{_UPPERCASE_CHARS}{_TITLECASE_CHARS}]')
           AND NOT regexp_matches(w, '(^|[^{_UPPERCASE_CHARS}{_LOWERCASE_CHARS}{_TITLECASE_CHARS}])[{_LOWERCASE_CHARS}]')
       )) AS count_words_title,
       regexp_matches(body, '[{_WHITESPACE_CHARS}]https?:')::INTEGER AS contains_url,
       coalesce(list_avg(list_transform(words, lambda w: length(w))), 0) AS mean_word_len,
       100 * {_count(".,;:")} / greatest(len(words), 1) AS punct_percent
FROM split
"""


CLEANED_TEXTS = build_cleaned_texts_sql(DISTINCT_COMMENTS)

TEXT_FEATURES = build_text_features_sql(CLEANED_TEXTS)

CLEAN_COMMENT_TEXT = f"""
SELECT name, t.body, contains_html, contains_url,
       regexp_matches(coalesce(c.body, ''), 'https?:')::INTEGER AS had_url
FROM ({TEXT_FEATURES}) t JOIN ({DISTINCT_COMMENTS}) c USING (name)
"""

WORD_FEATURES = f"""
SELECT name, body_char_count, body_num_words, num_unique_words, stopword_count, words_vs_unique,
       mean_word_len, word_density
FROM ({TEXT_FEATURES})
"""

LETTER_CASE_FEATURES = f"""
SELECT name, capitals, caps_vs_length, upper_case_word_count, count_words_title
FROM ({TEXT_FEATURES})
"""

PUNCTUATION_FEATURES = f"""
SELECT name, num_exclamation_marks, num_question_marks, num_punctuation, num_symbols,
       punctuation_count, punct_percent
FROM ({TEXT_FEATURES})
"""

COMMENT_SENTIMENT = f"""
WITH split AS (SELECT name, {NORMALIZED_WORDS} AS words FROM ({CLEANED_TEXTS})),
occurrences AS (
    SELECT name, unnest(words) AS word, unnest(list_prepend('', words)) AS previous FROM split
), senses AS (
    SELECT word, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity
    FROM sentiment_lexicon GROUP BY word
), matches AS (
    SELECT name, subjectivity,
           polarity * if(previous IN ('no', 'not', 'never'), -0.5, 1) AS polarity
    FROM occurrences JOIN senses USING (word)
)
SELECT name, count(polarity) AS n_matches, coalesce(avg(polarity), 0) AS polarity,
       coalesce(avg(subjectivity), 0) AS subjectivity
FROM split LEFT JOIN matches USING (name) GROUP BY name
"""

PART_OF_SPEECH_FEATURES = f"""
WITH sized AS (
    SELECT *, nullif(length(body), 0) AS n_chars, nullif(len({_WORDS}), 0) AS n_words
    FROM ({CLEANED_TEXTS})
), tokens AS (
    SELECT name, n_chars, n_words,
           unnest(string_split(regexp_replace(body, '[[:punct:]]', '', 'g'), ' ')) AS token
    FROM sized
), counts AS (
    SELECT name, n_chars, n_words,
           count(*) FILTER (tag IN ('NN', 'NNP', 'NNPS', 'NNS')) AS nouns,
           count(*) FILTER (tag IN ('JJ', 'JJR', 'JJS')) AS adjectives,
           count(*) FILTER (tag IN ('VB', 'VBD', 'VBG', 'VBN', 'VBP', 'VBZ')) AS verbs
    FROM tokens LEFT JOIN tag_lexicon ON word = lower(nullif(token, '')) GROUP BY ALL
)
SELECT name, nouns, adjectives, verbs,
       nouns / n_chars AS nouns_vs_length, adjectives / n_chars AS adjectives_vs_length,
       verbs / n_chars AS verbs_vs_length, nouns / n_words AS nouns_vs_words,
       adjectives / n_words AS adjectives_vs_words, verbs / n_words AS verbs_vs_words
FROM counts
"""

TAG_VOCABULARY = f"""
WITH words AS (
    SELECT lower(token) AS word, count(*) AS n_occurrences
    FROM (
        SELECT unnest(string_split(regexp_replace(body, '[[:punct:]]', '', 'g'), ' ')) AS token
        FROM ({CLEANED_TEXTS})
    )
    WHERE token <> '' GROUP BY 1
), endings AS (
    SELECT word, unnest([right(word, n) FOR n IN range(least(length(word), longest) + 1)]) AS ending
    FROM (SELECT word FROM words UNION SELECT word FROM tag_lexicon),
         (SELECT max(length(word)) AS longest FROM tag_lexicon)
), votes AS (
    SELECT ending, tag, count(*) AS n FROM endings JOIN tag_lexicon USING (word) GROUP BY ALL
), guesses AS (
    SELECT word, ending, votes.tag, n - coalesce(own.tag = votes.tag, false)::INTEGER AS others
    FROM endings JOIN votes USING (ending) LEFT JOIN tag_lexicon own USING (word)
    WHERE others > 0
    QUALIFY row_number() OVER (
        PARTITION BY word ORDER BY length(ending) DESC, others DESC, votes.tag
    ) = 1
)
SELECT word, n_occurrences, (own.tag IS NOT NULL)::INTEGER AS is_listed, ending,
       guesses.tag AS guessed_tag, coalesce(own.tag, guesses.tag) AS tag
FROM words LEFT JOIN guesses USING (word) LEFT JOIN tag_lexicon own USING (word)
"""

POS_TAG_ACCURACY = f"""
SELECT ending_length, count(*) FILTER (is_listed = 1) AS n_listed,
       count(*) FILTER (is_listed = 1 AND guessed_tag = tag) AS n_right,
       count(*) FILTER (is_listed = 0) AS n_guessed, n_right / nullif(n_listed, 0) AS accuracy
FROM (SELECT *, length(ending)::INTEGER AS ending_length FROM ({TAG_VOCABULARY}))
WHERE ending IS NOT NULL GROUP BY ROLLUP (ending_length)
"""

INFERRED_PART_OF_SPEECH = PART_OF_SPEECH_FEATURES.replace(
    "tag_lexicon", f"({TAG_VOCABULARY})"
)

TEXT_FEATURES_FULL = f"""
SELECT * EXCLUDE (body, n_matches, nouns, adjectives, verbs)
FROM ({TEXT_FEATURES}) t
JOIN ({COMMENT_SENTIMENT}) s USING (name)
JOIN ({PART_OF_SPEECH_FEATURES}) p USING (name)
"""

DOCUMENT_TEXT_FEATURES = f"""
SELECT * EXCLUDE (body)
         RENAME (body_char_count AS text_char_count, body_num_words AS text_num_words)
FROM ({build_text_features_sql(f"SELECT doc_id, {_strip_urls_sql('text')} AS body FROM documents")})
"""
