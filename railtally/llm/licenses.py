"""Licence detection using a positional inverted index of rare words.

The first pass computes the document frequency of each word in the known notices. Each notice is
then indexed by its rarest words and their positions. In the second pass, each indexed word in a
document votes for the notice's implied start offset. Where enough votes agree, the key phrases
are verified.

The index is as small as the notices and is inlined in the query plan, so document text and tokens
are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.corpus import PassthroughColumns
from railtally.llm.expressions import TERM_PATTERN, array_sum, let, terms
from railtally.llm.license_notices import LICENSE_NAMES, NOTICES, Notice


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    rare_words: int = 8,
    slack: int = 3,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect licence mentions and notices in the ``text`` column.

    Each text is split into ``n_words`` words, ignoring ASCII punctuation and ASCII case.
    ``mentions`` holds the ``label`` and zero-based ``word`` offset of each occurrence of one of
    ``names``. ``notices`` holds the same fields plus a ``score`` for each notice's best match.

    A notice is indexed by the rarer half of its words, up to ``rare_words``. Its score is the
    IDF-weighted fraction of those words found within ``slack`` words of their expected position.
    A match must reach ``min_score`` and contain all key phrases. ``labels`` is the sorted list of
    detected labels, and ``score`` is the highest notice score, or 0 if none match.

    All rows and other columns are preserved; output columns overwrite those with the same name.
    Null and empty texts have no words or labels, and long texts are not truncated. Ties go to the
    earliest match. IDs are ignored, and duplicate rows count as separate documents.
    """
    passthrough = PassthroughColumns(docs, "text")
    notice_terms = [_extract_terms(notice.text) for notice in notices]
    if not (
        notice_terms and names and all(notice_terms) and all(map(_extract_terms, names))
    ):
        raise ValueError("a scan needs notices and names, and each needs a word")
    idf = _inverse_document_frequencies(passthrough.rows, set().union(*notice_terms))
    postings = _build_inverted_index(notice_terms, idf, rare_words)
    search_terms = [*postings, *(_extract_terms(name)[0] for name in names)]

    def scan(words: Column) -> Column:
        return let(
            _find_positions(words, search_terms),
            lambda positions: find_matches(words, positions),
        )

    def find_matches(words: Column, positions: Column) -> Column:
        votes = _alignment_votes(words, positions, postings)
        alignments = let(
            votes, lambda bound_votes: _score_votes(bound_votes, rare_words, slack)
        )
        candidates = F.filter(
            alignments, lambda alignment: alignment["score"] >= min_score
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_license_mentions(words, positions, names).alias("mentions"),
            _best_verified_alignments(candidates, words, notices, slack).alias(
                "notices"
            ),
        )

    return passthrough.deliver(
        passthrough.rows.select("*", F.inline(F.array(let(terms("text"), scan)))),
        *("n_words", "mentions", "notices"),
        labels=F.sort_array(F.array_union("mentions.label", "notices.label")),
        score=F.coalesce(F.array_max("notices.score"), F.lit(0.0)),
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute corpus-wide IDF, collecting one count per vocabulary word plus the document count."""
    doc_count_key = ""
    sorted_vocab = sorted(vocabulary)
    doc_terms = F.array_distinct(
        F.filter(terms("text"), lambda word: word.isin(sorted_vocab))
    )
    terms_df = docs.select(
        F.explode(F.array_append(doc_terms, doc_count_key)).alias("word")
    )
    doc_freq = defaultdict(int, terms_df.groupBy("word").count().collect())
    return {
        word: 1 + log((doc_freq[doc_count_key] + 1) / (doc_freq[word] + 1))
        for word in vocabulary
    }


def _build_inverted_index(
    notices: Sequence[list[str]], idf: Mapping[str, float], rare_words: int
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for notice_id, words in enumerate(notices):
        by_idf = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])
        rarest = by_idf[: min(rare_words, (len(words) + 1) // 2)]
        total = sum(idf[word] for _, word in rarest)
        for pos, word in rarest:
            postings[word].append(
                {"notice": notice_id, "place": pos, "share": idf[word] / total}
            )
    return postings


def _alignment_votes(
    words: Column, positions: Column, postings: Mapping[str, list[dict]]
) -> Column:
    """Return sorted votes for the notice and start offset (``origin``) each rare word implies."""
    index = F.map_from_arrays(
        _nested_literal(list(postings)), _nested_literal(list(postings.values()))
    )

    def build_votes(pos: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            origin = (pos - posting["place"]).alias("origin")
            return F.struct(
                posting["notice"].alias("notice"), origin, posting.alias("posting")
            )

        return F.transform(index[words[pos]], to_vote)

    indexed_positions = F.filter(positions, lambda pos: words[pos].isin(list(postings)))
    return F.sort_array(F.flatten(F.transform(indexed_positions, build_votes)))


def _score_votes(votes: Column, rare_words: int, slack: int) -> Column:
    """Score each vote by summing the weights of the distinct postings that align with it."""
    max_aligned = rare_words * (slack + 1)

    def score_vote(vote: Column, i: Column) -> Column:
        def is_aligned(other: Column) -> Column:
            return (other["notice"] == vote["notice"]) & (
                other["origin"] <= vote["origin"] + slack
            )

        aligned_postings = F.filter(F.slice(votes, i + 1, max_aligned), is_aligned)[
            "posting"
        ]
        score = F.round(
            array_sum(F.array_distinct(aligned_postings)["share"], "double"), 6
        )
        return F.struct(
            vote["notice"].alias("notice"),
            score.alias("score"),
            (-vote["origin"]).alias("earliness"),
        )

    return F.transform(votes, score_vote)


def _best_verified_alignments(
    alignments: Column, words: Column, notices: Sequence[Notice], slack: int
) -> Column:
    """Return each notice's best alignment among those that contain all its key phrases."""
    lengths = _nested_literal([len(_extract_terms(notice.text)) for notice in notices])
    phrases = _nested_literal(
        [
            [f" {' '.join(_extract_terms(key))} " for key in notice.key_phrases]
            for notice in notices
        ]
    )
    labels = F.lit([notice.label for notice in notices])

    def has_key_phrases(alignment: Column) -> Column:
        start = F.greatest(-alignment["earliness"] - slack, F.lit(0))
        region = F.slice(words, start + 1, lengths[alignment["notice"]] + 2 * slack)
        padded_text = F.concat(F.lit(" "), F.array_join(region, " "), F.lit(" "))
        return F.forall(
            phrases[alignment["notice"]], lambda phrase: padded_text.contains(phrase)
        )

    def deduplicate_by_notice(ranked: Column) -> Column:
        def is_top_ranked(alignment: Column, i: Column) -> Column:
            return (i == 0) | (alignment["notice"] != F.get(ranked, i - 1)["notice"])

        return F.filter(ranked, is_top_ranked)

    def to_match(alignment: Column) -> Column:
        start = F.greatest(-alignment["earliness"], F.lit(0)).alias("word")
        return F.struct(
            labels[alignment["notice"]].alias("label"),
            start,
            alignment["score"].alias("score"),
        )

    ranked = F.sort_array(F.filter(alignments, has_key_phrases), asc=False)
    return F.transform(F.reverse(let(ranked, deduplicate_by_notice)), to_match)


def _find_license_mentions(
    words: Column, positions: Column, names: Mapping[str, str]
) -> Column:
    patterns = [(_extract_terms(name), label) for name, label in names.items()]

    def find_mentions_at(pos: Column) -> Column:
        def match_phrase(phrase: list[str], label: str) -> Column:
            is_match = F.slice(words, pos + 1, len(phrase)) == _nested_literal(phrase)
            return F.when(
                is_match, F.struct(F.lit(label).alias("label"), pos.alias("word"))
            )

        return F.array_compact(
            F.array(*(match_phrase(*pattern) for pattern in patterns))
        )

    starts = F.filter(
        positions, lambda pos: words[pos].isin([phrase[0] for phrase, _ in patterns])
    )
    return F.flatten(F.transform(starts, find_mentions_at))


def _find_positions(words: Column, search_terms: list[str]) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(search_terms), pos))
    )


def _extract_terms(text: str) -> list[str]:
    return re.findall(TERM_PATTERN, text.encode().lower().decode())


def _nested_literal(value: list) -> Column:
    """Build one literal from nested lists and dicts of numbers and terms. Terms need no escaping."""

    def to_sql(item) -> str:
        if isinstance(item, list):
            return f"array({', '.join(map(to_sql, item))})"
        if isinstance(item, dict):
            return f"struct({', '.join(f'{to_sql(field)} AS {name}' for name, field in item.items())})"
        return (
            f"'{item}'"
            if isinstance(item, str)
            else f"{item}{'D' * isinstance(item, float)}"
        )

    return F.expr(to_sql(value))
