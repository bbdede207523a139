r"""The chat template and a visitor that renders typed content parts with it.

    <turn><role>user</role>What is this? <image 1/></turn>
    <turn><role>assistant</role>A cat.</turn>

In text and roles, anything that could start a template tag is escaped with a backslash after its
`<`, even if it already has backslashes: `</turn>` becomes `<\/turn>`. Other text is unchanged.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

ATTACHMENT_TYPES = ("image", "audio", "document")

_TAG_LOOKAHEAD = r"(?=\\*/?(?:turn|role|image|audio|document))"
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class MediaCosts:
    """Token costs of attachments. An unknown size counts as one tile, second or page."""

    tile_pixels: int = 512
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 800


def escape(text: str) -> str:
    return re.sub("<" + _TAG_LOOKAHEAD, r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\" + _TAG_LOOKAHEAD, "<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn, leaving attachments as placeholders."""
    return (
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    )


class ConversationRenderer:
    """A visitor that renders a conversation's turns in order, dispatching on each part's type.

    Attachment numbering continues after `earlier`, the attachment count of preceding segments.
    """

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        costs: MediaCosts,
        loss_role: str,
        earlier: int = 0,
    ):
        self._count_tokens = count_tokens
        self._costs = costs
        self._loss_role = loss_role
        self._pieces: list[str] = []
        self._length = 0
        self._learning = False
        self._earlier = earlier
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple] = []
        self.n_tokens = 0

    @property
    def formatted(self) -> str:
        return "".join(self._pieces)

    def visit_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        self._learning = role == self._loss_role
        role = escape(role or "")
        self._write(f"<turn><role>{role}</role>", 3 + self._count_tokens(role))
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for visit, group in groupby(
            filter(None, parts or ()), lambda part: visitors.get(part["type"])
        ):
            if visit is None:
                # Concatenate before escaping so that a tag split across parts is still escaped.
                self.visit_text("".join(part.get("text") or "" for part in group))
            else:
                for part in group:
                    visit(part)
        self._write("</turn>\n", 1)

    def visit_text(self, text: str) -> None:
        text = escape(text)
        if self._learning and text:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._write(text, self._count_tokens(text))

    def visit_image(self, part: dict) -> None:
        tiles = [
            _count_units(part.get(dim), self._costs.tile_pixels)
            for dim in ("width", "height")
        ]
        self._attach(part, math.prod(tiles) * self._costs.tile_tokens)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part, _count_units(part.get("seconds")) * self._costs.second_tokens
        )

    def visit_document(self, part: dict) -> None:
        self._attach(part, _count_units(part.get("pages")) * self._costs.page_tokens)

    def _attach(self, part: dict, n_tokens: int) -> None:
        number = self._earlier + len(self.attachments) + 1
        self.attachments.append(
            (number, part["type"], part.get("uri"), self._length, n_tokens)
        )
        self._write(f"<{part['type']} {number}/>", n_tokens)

    def _write(self, text: str, n_tokens: int) -> None:
        self._pieces.append(text)
        self._length += len(text)
        self.n_tokens += n_tokens


def _count_units(amount: float | None, unit: int = 1) -> int:
    return (
        math.ceil(amount / unit) if amount is not None and 0 < amount < math.inf else 1
    )
