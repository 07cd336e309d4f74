"""Rule-based classification of free-text resolution notes into outcome themes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.text import is_blank
from wardlight.operators.counting import count_by
from wardlight.operators.staging import normalize_labels

NO_NOTE = "no_note"
NOT_FIXED = "not_fixed"
OTHER = "other"

# Regex patterns for the phrases that signal each theme. Themes that qualify a repair come before
# "fixed", since ties go to the theme listed first.
THEME_CUES = {
    "duplicate": (
        "duplicate",
        "(earlier|previous|existing) (report|request|complaint)",
        "already (reported|following|logged)",
    ),
    "withdrawn": ("withdr[ae]wn?", "cancell?ed", "no longer (needed|required)"),
    "no_access": (
        "(could not|couldn't|unable to) (get in|enter|gain access|gain entry|access)",
        "no (access|answer|one home)",
        "(access|entry) (was )?(denied|refused)",
    ),
    "nothing_found": (
        "(saw|found|observed) (nothing|no)",
        "nothing (amiss|found|wrong)",
        "no (evidence|sign|violation|fault)s?",
        "(could not|couldn't|unable to) (find|locate)",
    ),
    "referred": (
        "outside (the|our|its) (remit|jurisdiction)",
        "(passed|referred|forwarded|transferred) (on )?to",
    ),
    "enforcement": (
        "(warning|summons|fined|penalty)",
        "(issued|served) a (notice|violation)",
    ),
    "temporary_fix": (r"made (\w+ ){0,2}safe", "temporar(y|ily)", "for now"),
    "in_progress": (
        "being (arranged|scheduled|investigated)",
        "(waiting for|awaiting)",
        "(in progress|under way)",
        "(not yet( been)?|will be) inspected",
    ),
    "fixed": (
        r"put (\w+ ){0,2}right",
        r"signed (\w+ ){0,2}off",
        "(fixed|repaired|mended|resolved|corrected|restored|replaced|removed|cleared|cleaned)",
    ),
}

# The theme to use when a cue's clause is negated or deferred. Unmapped cues are then ignored.
NEGATED_THEMES = {"fixed": NOT_FIXED, "temporary_fix": NOT_FIXED}
DEFERRED_THEMES = {"fixed": "in_progress", "in_progress": "in_progress"}

_CLAUSE_BOUNDARY_PATTERN = (
    r"[.,;:!?()]|\b(?:and|but|however|although|though|because|so|after|before|when|once|since|"
    r"while|who|which|as|with|instead)\b"
)
_NEGATION_PATTERN = (
    r"\b(?:not(?! only)|\w+n't|cannot|never|neither|nor|none|nothing|nobody|unable|impossible|"
    r"(?:failed|refused|declined) to|(?:no|without)(?! (?:cost|charge|delay)))\b"
)
_DEFERRAL_PATTERN = (
    r"\b(?:yet|to be|(?:will|shall|should|must|may|might|would)(?! not| never)|if)\b"
)


def _match_clause_themes(clause: Column, cues: Mapping[str, Sequence[str]]) -> Column:
    """Return an array with the theme each cue group matches in the clause, or null for no match."""
    matched_themes = []
    for theme, phrases in cues.items():
        pattern = rf"(?U)\b({'|'.join(phrases)})\b"
        # A cue such as "no access" contains a negation itself, so check only the surrounding text.
        context = (
            clause
            if theme in NEGATED_THEMES
            else F.regexp_replace(clause, pattern, " ")
        )
        resolved_theme = (
            F.when(~clause.rlike(pattern), None)
            .when(context.rlike(_DEFERRAL_PATTERN), F.lit(DEFERRED_THEMES.get(theme)))
            .when(context.rlike(_NEGATION_PATTERN), F.lit(NEGATED_THEMES.get(theme)))
        )
        matched_themes.append(resolved_theme.otherwise(theme))
    return F.array(*matched_themes)


def classify_theme(
    note_column: str, cues: Mapping[str, Sequence[str]] = THEME_CUES
) -> Column:
    """Return the theme matched most often across the note's clauses, ignoring case and spacing.

    A cue is remapped or ignored if its clause is negated ("could not be repaired", "no summons
    was issued") or deferred ("will be repaired").
    """
    normalized_note = F.regexp_replace(
        F.translate(F.lower(note_column), "’", "'"), r"(?U)\s+", " "
    )
    clauses = F.split(normalized_note, _CLAUSE_BOUNDARY_PATTERN)
    matched_themes = F.flatten(
        F.transform(clauses, lambda clause: _match_clause_themes(clause, cues))
    )
    # In a tie, "not_fixed" ranks above "fixed" but below every theme that gives a reason.
    priority_order = [
        OTHER,
        *(name for name in cues if name != "fixed"),
        NOT_FIXED,
        "fixed",
        "in_progress",
    ]

    def select_top_theme(themes: Column) -> Column:
        def score_theme(theme: Column, index: Column) -> Column:
            match_count = F.size(
                F.filter(themes, lambda matched_theme: matched_theme == theme)
            )
            return F.struct(
                match_count.alias("hits"),
                (-index).alias("precedence"),
                theme.alias("theme"),
            )

        return F.array_max(F.transform(F.lit(priority_order), score_theme)).theme

    # Passing the matched themes through a lambda avoids re-evaluating them for every theme scored.
    return F.when(is_blank(note_column), NO_NOTE).otherwise(
        F.transform(F.array(matched_themes), select_top_theme)[0]
    )


def resolution_themes(
    raw: DataFrame, cues: Mapping[str, Sequence[str]] = THEME_CUES
) -> DataFrame:
    """Return the row count, share of agency rows and most frequent note per agency and theme.

    Most notes are boilerplate, so they are aggregated first and each distinct note is classified
    once per agency. The `typical_note` of the theme "other" shows which cue to add next.
    """
    requests = normalize_labels(raw, "agency").withColumnRenamed(
        "resolution_description", "note"
    )
    note_counts = count_by(requests, ["agency", "note"]).withColumn(
        "theme", classify_theme("note", cues)
    )
    theme_counts = note_counts.groupBy("agency", "theme").agg(
        F.sum("request_count").alias("request_count"),
        F.expr("min(struct(-request_count, note)).note AS typical_note"),
    )
    share = F.col("request_count") / F.sum("request_count").over(
        Window.partitionBy("agency")
    )
    return theme_counts.select(
        "agency", "theme", "request_count", share.alias("share"), "typical_note"
    )
