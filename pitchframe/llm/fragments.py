"""Token alignments over byte ranges that can be merged associatively.

Two tokenisations of a text are aligned by a sequence of *steps*, one for each offset at which a token ends. A step
records whether a token ends on side A, on side B or on both; a shared boundary closes a *group*. The A and B tokens
that cover a step overlap, so each step also corresponds to one *link*.
"""

from dataclasses import dataclass

import numpy as np

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS


@dataclass(frozen=True)
class Stretch:
    """Consecutive alignment steps, the ids of the tokens that end in them, and the byte offset of the last step."""

    end: int = 0
    a_ids: tuple[int, ...] = ()
    b_ids: tuple[int, ...] = ()
    steps: bytes = b""

    def __add__(self, other: "Stretch") -> "Stretch":
        end = max(self.end, other.end)
        return Stretch(
            end,
            self.a_ids + other.a_ids,
            self.b_ids + other.b_ids,
            self.steps + other.steps,
        )


@dataclass(frozen=True)
class Fragment:
    """The alignment of a byte range. Fragments form a monoid under ``+``, with the empty fragment as identity.

    ``prefix`` extends to the first shared boundary, and may continue a group from the previous range. ``closed``
    holds the complete groups that follow. ``suffix`` starts a group that a later range closes, and is ``None`` if
    there is no shared boundary.
    """

    prefix: Stretch = Stretch()
    closed: tuple[Stretch, ...] = ()
    suffix: Stretch | None = None

    @classmethod
    def of_range(
        cls,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        flags: np.ndarray,
        base_offset: int,
        byte_range: range,
    ) -> "Fragment":
        """Align the tokens that end in ``byte_range``, given per-byte token-end ``flags`` from ``base_offset`` on."""

        def build_stretch(start: int, stop: int) -> Stretch:
            def slice_ids(ids: np.ndarray, side: int) -> tuple[int, ...]:
                n_before, n_within = (
                    np.count_nonzero(part & side)
                    for part in (flags[:start], flags[start:stop])
                )
                return tuple(ids[n_before : n_before + n_within].tolist())

            positions = start + np.flatnonzero(flags[start:stop])
            end = base_offset + int(positions[-1]) + 1 if len(positions) else 0
            return Stretch(
                end,
                slice_ids(a_ids, A_ENDS),
                slice_ids(b_ids, B_ENDS),
                flags[positions].tobytes(),
            )

        low = byte_range.start - base_offset
        high = byte_range.stop - base_offset
        shared_boundaries = low + 1 + np.flatnonzero(flags[low:high] == BOTH_END)
        if not len(shared_boundaries):
            return cls(build_stretch(low, high))
        first = shared_boundaries[0]
        last = shared_boundaries[-1]
        return cls(
            build_stretch(low, first),
            _omit_if_empty(build_stretch(first, last)),
            build_stretch(last, high),
        )

    def __add__(self, other: "Fragment") -> "Fragment":
        if self.suffix is None:
            return Fragment(self.prefix + other.prefix, other.closed, other.suffix)
        merged = self.suffix + other.prefix
        if other.suffix is None:
            return Fragment(self.prefix, self.closed, merged)
        return Fragment(
            self.prefix,
            self.closed + _omit_if_empty(merged) + other.closed,
            other.suffix,
        )


TEXT_START = Fragment(suffix=Stretch())
"""The start of a text is a shared boundary, so whatever follows this fragment starts a new group."""


def _omit_if_empty(stretch: Stretch) -> tuple[Stretch, ...]:
    return (stretch,) if stretch.steps else ()
