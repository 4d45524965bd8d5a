"""Render chat turns as templated text and parse them back, using Spark SQL expressions."""

from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format: ``<s>[INST]user[/INST]Hello</s>[INST]assistant[/INST]...``.

    Where a role or a text spells a control string, a backslash goes after its first character, so
    that neither a tokenizer nor a reader takes it for one. A spelling that already has backslashes
    there gets one more, which makes this reversible. Other text is never touched.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        markers = astuple(self)
        if min(map(len, markers)) < 2 or "\\" in "".join(markers):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        suffix_chars = "".join(marker[1:] for marker in markers)
        if any(
            a.startswith(b) or a[0] in suffix_chars for a, b in permutations(markers, 2)
        ):
            raise ValueError("control strings must not be able to overlap")

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, f"({self._spellings(0)})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, rf"({self._spellings(1)})\\", "$1")

    def header(self, role: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return F.concat(F.lit(self.role_start), self.escape(role), F.lit(self.role_end))

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn: header, escaped text and end marker."""
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(segment: Column) -> Column:
            role = F.substring_index(segment, self.role_end, 1)
            text = F.substring_index(
                F.substring_index(segment, self.turn_end, 1), self.role_end, -1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(formatted, rf"\Q{self.role_start}\E")
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def _spellings(self, min_backslashes: int) -> str:
        """Build a regex for the first character of any control string.

        It matches only occurrences escaped with at least ``min_backslashes`` backslashes.
        """
        return "|".join(
            rf"\Q{marker[0]}\E(?=\\{{{min_backslashes},}}+\Q{marker[1:]}\E)"
            for marker in astuple(self)
        )
