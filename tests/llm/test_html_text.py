"""Main text of pages with a misleading hint; all pages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from playlog.llm.html_text import main_text, minimum_cut

LONG = " ".join(["The river rose again last night and the town closed both of its bridges to all traffic."] * 3)
STORY = [LONG, "Nobody was hurt.", LONG + " More rain is due."]
BODY = "".join(f"<p>{p}</p>" for p in STORY)
FRAME = "<body><nav><a href='/'>Home</a></nav>{}<footer>Imprint</footer></body>"


@pytest.mark.parametrize("page", [
    f"<div class='content no-sidebar'>{BODY}</div>",
    f"<div class='sidebar-layout'>{BODY}</div>",
    f"<div class='sidebar-layout'><article>{BODY}</article></div>",
])
def test_one_misleading_name_does_not_lose_the_story(page):
    assert main_text(FRAME.format(page)) == "\n".join(STORY)


def test_a_story_beside_an_article_element_with_a_teaser_is_kept():
    text = main_text(FRAME.format(f"<div>{BODY}</div><article><p>Read on: the mayor speaks.</p></article>"))
    assert text.startswith("\n".join(STORY)) and "Imprint" not in text


def test_comments_and_short_parts_around_an_article_stay_out():
    page = f"<div class='ad'>{LONG}</div><article>{BODY}<p><a href='/x'>Map</a></p><div class='post-comments'><p>{LONG}</p></div></article>"
    assert main_text(FRAME.format(page)) == "\n".join([*STORY, "Map"])


@pytest.mark.parametrize(("part", "text"), [
    ("<p>Before <svg/>after.</p>", "Before after."),
    ("<p>An icon <svg><title>no</title></svg>here.</p>", "An icon here."),
    ("<p>The sum <math><mi>x</mi></math> and <object>the map</object>.</p>", "The sum x and the map."),
    ("<p class=\"a\"\">A stray quote.</p>", "A stray quote."),
    ("<p title='a > b'>A sign in a value.</p>", "A sign in a value."),
    ("<p>An open <iframe>frame.</p>", "An open frame."),
])
def test_odd_tags_lose_no_text_and_leave_no_markup(part, text):
    assert main_text(FRAME.format(f"<article>{BODY}{part}{BODY}</article>")) == "\n".join([*STORY, text, *STORY])


def test_the_cut_has_the_least_cost_of_all_labellings():
    dice = random.Random(5)
    for _ in range(300):
        n = dice.randint(1, 8)
        costs = [(dice.choice([0, 0.5, 1.25, 3]), dice.choice([0, 0.5, 1.25, 3])) for _ in range(n)]
        edges = {(a, b): dice.choice([0.4, 0.8, 1.2]) for a in range(n) for b in range(a + 1, n) if dice.random() < 0.4}

        def cost(content):
            return (sum(c[1] if mine else c[0] for mine, c in zip(content, costs))
                    + sum(w for (a, b), w in edges.items() if content[a] != content[b]))

        least = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(minimum_cut(costs, edges)) - least) < 1e-6


def test_pages_of_many_blocks_take_time_in_proportion():
    # Short lines and links take turns, so that nearly every label depends on its neighbours.
    parts = ["<p>Rain fell.</p>", "<p><a href='/x'>More</a></p>", "<p>It was a cold day and all went home early.</p>", "<p>Map</p>"]
    page = "<div>" + "".join(parts[i * i % 7 % 4] for i in range(100_000)) + "</div>"
    start = time.process_time()
    assert main_text(page).count("\n") > 10_000
    assert main_text("<iframe>" * 50_000 + "end") is not None
    assert time.process_time() - start < 60
