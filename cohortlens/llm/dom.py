"""Lenient HTML parsing into a tree of block elements, and tree matching."""

import html
import re
from dataclasses import dataclass, field

# An element's label and its children's outlines.
Outline = tuple[str, tuple]

# HTML tags grouped by how the parser handles them. All other tags are treated as inline.
_PROSE_TAGS = set(
    "p li dt dd h1 h2 h3 h4 h5 h6 blockquote pre tr figure figcaption caption".split()
)
_BOILERPLATE_TAGS = set(
    "nav aside header footer form menu dialog button select search".split()
)
_CONTAINER_TAGS = set(
    "div section article main ul ol dl table td th address details summary".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"center", "fieldset", "hgroup"}
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|video|audio|canvas"
)
# The open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MAX_DEPTH = 64
_MAX_SEPARATE_REPEATS = 16

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_SKIPPED_TAGS_PATTERN})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Tokens in class names, ids and roles that indicate boilerplate around the main content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header hidden masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar""".split()
)


@dataclass(eq=False, slots=True)
class Node:
    """A block element, labelled with its tag and the tokens in its class, id and role."""

    tag: str
    label: str
    parent: "Node | None"
    children: list["Node"] = field(default_factory=list)

    def outline(self) -> Outline:
        """Return the nested labels of this subtree, without any text."""
        return self.label, tuple(child.outline() for child in self.children)

    def furniture_marks(self) -> set[str]:
        """Return the label tokens that mark this node as boilerplate."""
        return _BOILERPLATE_TAGS & {self.tag} | _BOILERPLATE_NAMES.intersection(
            self.label.split()[1:]
        )


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, with the number of characters inside links."""

    node: Node
    text: str
    link_chars: int


def parse(markup: str) -> tuple[Node, list[TextBlock]]:
    """Parse HTML and return the root node and the text blocks in document order.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. Consecutive
    prose elements (paragraphs, list items, etc.) share one node, as do long runs of siblings with
    the same label, because they fill a single template slot. Elements beyond the maximum depth are
    merged into their ancestor.
    """
    root = Node("body", "body", None)
    stack = [root]
    blocks = []
    parts = []
    link_chars = 0
    in_link = False
    tokens = iter([*_MARKUP_RE.split(markup), None, "", "br", ""])
    for text, _, closing, tag, attributes in zip(*[tokens] * 5, strict=True):
        if text:
            parts.append(html.unescape(text))
            link_chars += len(parts[-1].strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr"):
            continue
        if parts and (block_text := " ".join("".join(parts).split())):
            blocks.append(TextBlock(stack[-1], block_text, link_chars))
        parts, link_chars = [], 0
        if closing:
            in_link = False
            _close_element(stack, tag)
        elif tag in _BLOCK_TAGS:
            _open(stack, tag, _build_node_label(tag, attributes) if attributes else tag)
    return root, blocks


def match_children(
    left: Outline, right: Outline, memo: dict
) -> tuple[int, dict[int, int]]:
    """Find the largest top-down, order-preserving match using simple tree matching (Yang, 1991).

    Returns the number of matched nodes and a mapping of child indices from ``left`` to ``right``.
    """
    if left[0] != right[0]:
        return 0, {}
    if (left, right) not in memo:
        left_children, right_children = left[1], right[1]
        dp = [[0] * (len(right_children) + 1) for _ in range(len(left_children) + 1)]
        for i in reversed(range(len(left_children))):
            for j in reversed(range(len(right_children))):
                score = (
                    match_children(left_children[i], right_children[j], memo)[0]
                    + dp[i + 1][j + 1]
                )
                dp[i][j] = max(score, dp[i + 1][j], dp[i][j + 1])
        alignment, i, j = {}, 0, 0
        while dp[i][j]:
            size = match_children(left_children[i], right_children[j], memo)[0]
            if size and dp[i][j] == size + dp[i + 1][j + 1]:
                alignment[i] = j
                i, j = i + 1, j + 1
            elif dp[i][j] == dp[i + 1][j]:
                i += 1
            else:
                j += 1
        memo[left, right] = dp[0][0] + 1, alignment
    return memo[left, right]


def _build_node_label(tag: str, attributes: str) -> str:
    tokens = []
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            tokens += _NAME_PART_RE.findall(value)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            tokens.append("hidden")
    return " ".join([tag, *sorted({token.lower() for token in tokens})])


def _open(stack: list[Node], tag: str, label: str) -> None:
    while stack[-1].tag == "p" or stack[-1].tag in _IMPLICIT_CLOSE_TAGS.get(tag, ()):
        stack.pop()
    if len(stack) == _MAX_DEPTH:
        return
    siblings = stack[-1].children
    max_repeats = 1 if tag in _PROSE_TAGS else _MAX_SEPARATE_REPEATS
    if len(siblings) < max_repeats or any(
        node.label != label for node in siblings[-max_repeats:]
    ):
        siblings.append(Node(tag, label, stack[-1]))
    stack.append(siblings[-1])


def _close_element(stack: list[Node], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
