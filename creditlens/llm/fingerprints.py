"""Merkle-tree fingerprints of documents, built with Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leaves are parts of paragraphs. They end with a sentence, or after a word that ends
# in s or 7, as many do; only text without either is cut by length.
# So leaves behind an edit stay as they were.
PIECE = (
    r"[^.!?\n\u3002\uFF01\uFF1F]{0,160}?(?:[.!?\n\u3002\uFF01\uFF1F]{1,8} ?|[s7] )"
    r"|[^.!?\n\u3002\uFF01\uFF1F]{1,160}"
)
# A leaf whose code starts so ends a section; one in 16 does.
SECTION_END = "0"
# Leaves are shown by so many characters of their codes.
SHOWN_CHARS = 8


def piece_codes(text: Column) -> Column:
    """Codes of the pieces of the paragraphs of a text, in order.

    Together the pieces hold every character once, so equal codes mean equal
    texts. Null and empty texts have no pieces.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.transform(pieces, F.md5)


def section_codes(codes: Column) -> Column:
    """Code of every section, a run of leaves up to one that starts with `SECTION_END`."""
    marked = F.transform(
        codes, lambda code: F.when(code.startswith(SECTION_END), F.concat(code, F.lit("\n"))).otherwise(code)
    )
    sections = F.split(F.array_join(marked, ""), "\n")
    return F.transform(F.filter(sections, lambda section: section != ""), F.md5)


def fingerprint(codes: Column) -> Column:
    """Root of the tree, then the first characters of its leaves' codes, as one string.

    Texts are equal if their roots are: those are built from whole codes. The
    short codes only show where texts differ.
    """
    root = F.md5(F.array_join(section_codes(codes), ""))
    shown = F.transform(codes, lambda code: F.left(code, F.lit(SHOWN_CHARS)))
    return F.concat(root, F.lit(":"), F.array_join(shown, ""))


def likeness(codes: Column, other: Column) -> Column:
    """Share of distinct leaves that two trees have in common, from 0 to 1.

    It is taken of the larger tree. Two empty texts are alike (1), an empty and
    another text are not (0).
    """
    larger = F.greatest(F.size(F.array_distinct(codes)), F.size(F.array_distinct(other)))
    common = F.size(F.array_intersect(codes, other))
    return F.when(larger == 0, F.lit(1.0)).otherwise(common / larger)


def changed_sections(sections: Column, other: Column) -> Column:
    """Numbers, from 0, of the sections that the other text lacks, wherever they stand.

    Both are columns of section codes. Of a section that the text has more often
    than the other one, the last places count.
    """

    def times(code: Column, among: Column) -> Column:
        return F.size(F.filter(among, lambda one: one == code))

    marked = F.transform(
        sections,
        lambda code, at: F.when(times(code, F.slice(sections, 1, at)) >= times(code, other), at),
    )
    return F.filter(marked, lambda at: at.isNotNull())


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and say how alike they are.

    `versions` has doc_id, text, edited_text and next_text, the text of another
    document. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, changed_sections (of the text, not in
    the edited one) and new_sections (of the edited text, not in the first), one row
    per input row. A null text counts as empty. Repeated rows give repeated results,
    other columns are not read, and an empty table gives an empty result.
    """
    trees = versions.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        piece_codes(F.col("text")).alias("codes"),
        piece_codes(F.col("edited_text")).alias("edited_codes"),
        piece_codes(F.col("next_text")).alias("next_codes"),
    )
    codes, edited = F.col("codes"), F.col("edited_codes")
    # The lambda binds the sections, so they are built once and not for every comparison.
    sections = F.array(F.struct(section_codes(codes).alias("own"), section_codes(edited).alias("edited")))
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(codes).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        likeness(codes, edited).alias("near_edited"),
        likeness(codes, F.col("next_codes")).alias("near_next"),
        F.flatten(F.transform(sections, lambda of: changed_sections(of["own"], of["edited"]))).alias("changed_sections"),
        F.flatten(F.transform(sections, lambda of: changed_sections(of["edited"], of["own"]))).alias("new_sections"),
    )
