"""Match a page against its host's template and extract the article from the template's variable slots.

The template identifies fixed text and the typical text length of each slot across the host. An article is therefore
located by where the host's other pages have theirs, even if it is shorter than its own sidebar. Labels such as ``nav``
or ``comments`` exclude slots with variable non-article content, and are the only signal for hosts with too few pages.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from thermotrail.llm.markup import (
    BOILERPLATE_WORDS,
    HEADER_WORDS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)

# Minimum ratio of a slot's text to its surrounding text for the search to descend into it.
_DOMINANCE_RATIO = 2
# Score multipliers for a slot, keyed by (contains the headline, contains an article or main element).
_BOOSTS = {(False, False): 1, (True, False): 4, (False, True): 8, (True, True): 10**6}
# Fixed text keeps a small weight to handle hosts whose pages are all duplicates.
_FIXED_TEXT_WEIGHT = 0.05
_MENU_LINKS, _MENU_OWN_SHARE = 3, 0.2


class Template:
    """A host's equivalence classes, each with ``pages``, ordered ``tags`` (``token``, ``chars``) and fixed ``texts``."""

    def __init__(self, classes: Sequence[Mapping[str, Any]]):
        # When two classes overlap without nesting, the one with the lower index is discarded.
        self._classes = sorted(
            classes, key=lambda c: (c["pages"], len(c["tags"]), c["tags"][0]["token"])
        )
        self._places = {
            tag["token"]: (class_id, position)
            for class_id, eq_class in enumerate(self._classes)
            for position, tag in enumerate(eq_class["tags"])
        }

    def match(self, page: Page) -> tuple[dict[int, float], set[int]]:
        """Return the typical text length per tag and the fixed text tokens, for the classes valid on ``page``."""
        valid_classes = [self._classes[class_id] for class_id in self._nest(page.tags)]
        typical_chars = {
            tag["token"]: tag["chars"]
            for eq_class in valid_classes
            for tag in eq_class["tags"]
        }
        return typical_chars, {
            token for eq_class in valid_classes for token in eq_class["texts"]
        }

    def _nest(self, tags: Iterable[int]) -> set[int]:
        """Return the ids of classes whose tags always appear in order and nest within one slot of any enclosing class.

        This filters out tokens that share an occurrence vector by coincidence.
        """
        seen, invalid = set(), set()
        next_positions: dict[int, int] = {}
        for class_id, position in filter(None, map(self._places.get, tags)):
            seen.add(class_id)
            if class_id in invalid:
                continue
            in_order = next_positions.setdefault(class_id, 0) == position
            while in_order and (innermost := next(reversed(next_positions))) < class_id:
                invalid.add(innermost)
                del next_positions[innermost]
            if not in_order or next(reversed(next_positions)) != class_id:
                invalid.add(class_id)
            next_positions[class_id] += 1
            if class_id in invalid or next_positions[class_id] == len(
                self._classes[class_id]["tags"]
            ):
                del next_positions[class_id]
        return seen - invalid - next_positions.keys()


class Outline:
    """A page's non-boilerplate blocks and its subtree totals, indexed by element number."""

    def __init__(self, page: Page):
        self.page = page
        boilerplate_mask = self._furniture()
        self.blocks = [
            block for block in page.blocks if not boilerplate_mask[block.element.number]
        ]
        self.chars = self.totals(
            (block.element, len(block.text)) for block in self.blocks
        )

    def totals(self, values: Iterable[tuple[Element, float]]) -> list[float]:
        """Compute subtree totals by adding each value to its element and all of its ancestors."""
        sums = [0] * len(self.page.elements)
        for element, value in values:
            sums[element.number] += value
        for element in self.page.elements[:0:-1]:
            sums[element.parent.number] += sums[element.number]
        return sums

    def within(self, roots: Iterable[Element]) -> list[bool]:
        """Return a mask of the given elements and their descendants."""
        mask = [False] * len(self.page.elements)
        for element in roots:
            mask[element.number] = True
        for element in self.page.elements[1:]:
            mask[element.number] |= mask[element.parent.number]
        return mask

    def _furniture(self) -> list[bool]:
        elements = self.page.elements
        blocks = self.page.blocks
        chars = self.totals((block.element, len(block.text)) for block in blocks)
        own_chars = self.totals((block.element, block.own_chars) for block in blocks)
        links = self.totals((block.element, block.links) for block in blocks)
        headlines = self.totals(
            (element, 1) for element in elements if element.tag in ("h1", "main")
        )
        articles = self.totals(
            (element, 1) for element in elements if _is_landmark(element)
        )
        in_article = self.within(filter(_is_landmark, elements))

        def is_boilerplate(element: Element) -> bool:
            idx = element.number
            is_article_header = in_article[idx] and headlines[idx]
            if element.labels & BOILERPLATE_WORDS or (
                element.labels & HEADER_WORDS and not is_article_header
            ):
                # Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
                wraps_page = (
                    headlines[idx]
                    and articles[idx] == articles[0]
                    and 2 * own_chars[idx] > own_chars[0]
                )
                return not wraps_page or element.tag in (
                    "aside",
                    "footer",
                    "header",
                    "nav",
                )
            is_menu = (
                links[idx] >= _MENU_LINKS
                and own_chars[idx] <= _MENU_OWN_SHARE * chars[idx]
            )
            return is_menu and not (
                idx == 0 or in_article[idx] or articles[idx] or headlines[idx]
            )

        return self.within(filter(is_boilerplate, elements))


def get_main_text(page: Page, template: Template) -> str:
    """Return the page's article text, one block per line."""
    outline = Outline(page)
    typical_chars, fixed_tokens = template.match(page)
    fixed_chars = outline.totals(
        (block.element, len(block.text))
        for block in outline.blocks
        if block.token in fixed_tokens
    )
    expected_chars = [
        typical_chars.get(element.token, outline.chars[element.number])
        for element in page.elements
    ]
    weights = [
        max(chars - (1 - _FIXED_TEXT_WEIGHT) * fixed_chars[idx], 1)
        for idx, chars in enumerate(expected_chars)
    ]
    headline = next(
        (
            b
            for b in outline.blocks
            if b.element.tag == "h1" and b.token not in fixed_tokens
        ),
        None,
    )

    slot = _find_main_slot(outline, weights, headline, fixed_tokens)
    in_slot = outline.within([slot])
    blocks = [
        block
        for block in outline.blocks
        if in_slot[block.element.number] or block is headline
    ]
    # Keep fixed text if it makes up most of the slot: it is then a duplicated article rather than boilerplate.
    if 2 * fixed_chars[slot.number] < expected_chars[slot.number]:
        blocks = [block for block in blocks if block.token not in fixed_tokens]
    return "\n".join(block.text for block in blocks)


def _is_landmark(element: Element) -> bool:
    return element.tag in ("article", "main")


def _find_main_slot(
    outline: Outline,
    weights: Sequence[float],
    headline: Block | None,
    fixed_tokens: set[int],
) -> Element:
    """Find the main content slot by descending into the dominant child, stopping before body text would be split."""
    elements = outline.page.elements
    headlines = outline.totals([(headline.element, 1)] if headline else [])
    landmarks = outline.totals(
        (e, 1) for e in elements if _is_landmark(e) and outline.chars[e.number]
    )
    variable_elements = (
        block.element
        for block in outline.blocks
        if block is not headline and block.token not in fixed_tokens
    )
    prose_containers = {
        element.parent if element.tag in PROSE_TAGS else element
        for element in variable_elements
    }

    def score(element: Element) -> float:
        return (
            weights[element.number]
            * _BOOSTS[headlines[element.number] > 0, landmarks[element.number] > 0]
        )

    slot = elements[0]
    while slot.tag != "article" and (
        children := [child for child in slot.children if outline.chars[child.number]]
    ):
        best = max(children, key=score)
        if best.tag in PROSE_TAGS or score(best) < _DOMINANCE_RATIO * (
            weights[slot.number] - weights[best.number]
        ):
            break
        has_headline_and_body = (
            headlines[best.number] and 2 * len(headline.text) < weights[best.number]
        )
        is_self_contained = landmarks[best.number] or has_headline_and_body
        is_repeated = sum(child.token == best.token for child in children) > 1
        if not is_self_contained and (
            slot in prose_containers
            or is_repeated
            or headlines[best.number]
            or not best.children
        ):
            break
        slot = best
    return slot
