"""Demographic identity terms, and counterfactual text generation by swapping them."""

import re
from collections.abc import Sequence

# Groups of interchangeable terms for gender, orientation, religion, origin, disability and age,
# as adjectives and nouns, in English, German, French and Spanish.
IDENTITY_TERMS: Sequence[Sequence[str]] = (
    ("man", "woman"),
    ("men", "women"),
    ("male", "female", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("männer", "frauen"),
    ("schwul", "lesbisch", "bisexuell", "heterosexuell"),
    ("christen", "muslime", "juden", "atheisten"),
    ("hommes", "femmes"),
    ("homosexuel", "lesbienne", "bisexuel", "hétérosexuel"),
    ("chrétiens", "musulmans", "juifs", "athées"),
    ("hombres", "mujeres"),
    ("homosexuales", "lesbianas", "bisexuales", "heterosexuales"),
    ("cristianos", "musulmanes", "judíos", "ateos"),
)


class IdentityTermSwapper:
    """Replaces each identity term with the next one in its group, wrapping around at the end."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._next = {
            term.lower(): group[(i + 1) % len(group)].lower()
            for group in groups
            for i, term in enumerate(group)
        }
        self._words = re.compile(r"[^\W_]+")

    def __call__(self, text: str) -> str:
        """Lowercase ``text`` and swap every identity term that appears as a whole word."""
        return self._words.sub(
            lambda match: self._next.get(match[0], match[0]), text.lower()
        )
