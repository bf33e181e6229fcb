"""Self-contained single-series SVG charts over [0, 1], rendered from data pre-aggregated in Spark."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html import escape

from riskloom.evaluation.outlines import PIXEL_COLUMNS

LEFT = 100
TOP = 64
WIDTH = PIXEL_COLUMNS
HEIGHT = 300
TICKS = 5
# Light theme colours, followed by dark mode overrides.
_STYLE = """
    text { font: 12px system-ui, sans-serif; fill: #52514e } .title { font-size: 15px; font-weight: 600; fill: #0b0b0b }
    .page { fill: #fcfcfb } .grid { stroke: #e1e0d9 } .guide { stroke: #898781; stroke-dasharray: 4 4 }
    .line { fill: none; stroke: #2a78d6; stroke-width: 2; stroke-linejoin: round }
    .dot { fill: #2a78d6; stroke: #fcfcfb; stroke-width: 2 } .bar { fill: #2a78d6 }
    @media (prefers-color-scheme: dark) {
        text { fill: #c3c2b7 } .title { fill: #ffffff } .page { fill: #1a1a19 } .grid { stroke: #2c2c2a }
        .line { stroke: #3987e5 } .dot { fill: #3987e5; stroke: #1a1a19 } .bar { fill: #3987e5 }
    }
"""

Point = tuple[float, float]


@dataclass(frozen=True)
class Chart:
    """SVG chart with a title and axis labels. ``diagonal`` labels an optional y = x reference line."""

    title: str
    x_label: str
    y_label: str
    diagonal: str | None = None

    def line(
        self,
        subtitle: str,
        points: Sequence[Point],
        annotations: Iterable[tuple[Point, str]] = (),
    ) -> str:
        """Render a line chart of points in the unit square, with a marker and tooltip for each annotation."""
        path = " ".join(f"{_scale_x(x)},{_scale_y(y)}" for x, y in points)
        markers = (
            f'<circle class="dot" cx="{_scale_x(x)}" cy="{_scale_y(y)}" r="5"><title>{escape(tooltip)}</title></circle>'
            for (x, y), tooltip in annotations
        )
        return self._framed(
            subtitle, 1, [f'<polyline class="line" points="{path}"/>', *markers]
        )

    def bars(self, subtitle: str, counts: Sequence[int]) -> str:
        """Render a histogram with equal-width bins."""
        y_max = _nice_axis_max(max(counts))
        bin_width = 1 / len(counts)
        bars = (
            f'<rect class="bar" x="{_scale_x(i * bin_width) + 1}" y="{_scale_y(count / y_max)}" width="{bin_width * WIDTH - 2:.2f}" '
            f'height="{count / y_max * HEIGHT:.2f}"><title>{i * bin_width:.2f} to {(i + 1) * bin_width:.2f}: '
            f"{count:,}</title></rect>"
            for i, count in enumerate(counts)
        )
        return self._framed(subtitle, y_max, bars)

    def _framed(self, subtitle: str, y_max: int, marks: Iterable[str]) -> str:
        size = f'width="{LEFT + WIDTH + 24}" height="{TOP + HEIGHT + 52}"'
        parts = [
            f'<svg xmlns="http://www.w3.org/2000/svg" {size} role="img" aria-label="{escape(self.title)}">',
            f'<style>{_STYLE}</style><rect class="page" {size}/>',
            f'<text class="title" x="{LEFT}" y="26">{escape(self.title)}</text>',
            _text(subtitle, LEFT, 46, "start"),
            _text(self.x_label, _scale_x(0.5), _scale_y(0) + 40),
            f'<g transform="rotate(-90)">{_text(self.y_label, -_scale_y(0.5), 20)}</g>',
        ]
        for tick in range(TICKS + 1):
            fraction = tick / TICKS
            parts += [
                f'<path class="grid" d="M{LEFT} {_scale_y(fraction)}h{WIDTH}"/>',
                _text(f"{fraction:g}", _scale_x(fraction), _scale_y(0) + 20),
                _text(
                    f"{fraction:g}" if y_max == 1 else f"{tick * y_max // TICKS:,}",
                    LEFT - 10,
                    _scale_y(fraction) + 4,
                    "end",
                ),
            ]
        if self.diagonal:
            reference_line = f'<path class="guide" d="M{_scale_x(0)} {_scale_y(0)}L{_scale_x(1)} {_scale_y(1)}"/>'
            parts += [
                reference_line,
                _text(self.diagonal, _scale_x(0.76), _scale_y(0.68), "start"),
            ]
        return "\n".join([*parts, *marks, "</svg>\n"])


def _nice_axis_max(max_count: int) -> int:
    """Return the smallest axis maximum >= ``max_count`` whose tick step is 1, 2 or 5 times a power of ten."""
    magnitude = 10 ** math.floor(math.log10(max(max_count / TICKS, 1)))
    return next(
        axis_max
        for step in (1, 2, 5, 10)
        if (axis_max := step * magnitude * TICKS) >= max_count
    )


def _scale_x(fraction: float) -> float:
    return round(LEFT + fraction * WIDTH, 2)


def _scale_y(fraction: float) -> float:
    return round(TOP + (1 - fraction) * HEIGHT, 2)


def _text(text: str, x: float, y: float, anchor: str = "middle") -> str:
    return f'<text x="{x}" y="{y}" text-anchor="{anchor}">{escape(text)}</text>'
