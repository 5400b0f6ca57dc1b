"""The main text of pages put together at random, of which the article is known. All pages are made up."""

import random
import time

import pytest

from cellmeter.llm.html_text import main_text, marking

WORDS = "river stone house early winter people walked through market under light along with bread while children".split()
LONG = "<p>" + "The harbour was quiet that morning, and the boats lay still at the pier. " * 4 + "</p>"


def block(rng, tag="p", least=12):
    words = rng.choices(WORDS, k=rng.randint(least, 60))
    marked = [f"<{t}>{w}</{t}>" if (t := rng.choice([None] * 15 + ["b", "em", 'a href="/x"'.split()[0]])) else w for w in words]
    space = [rng.choice([" ", " ", "\n", "  \t"]) for _ in words]
    return f"<{tag}>" + "".join(map("".join, zip(marked, space))) + f"</{tag}>", " ".join(words)


def junk(rng):
    name = rng.choice(["nav", "aside", "footer", "form", 'div class="ad-slot"', 'div id="comments"', 'section class="related-posts x"', 'div role="complementary"', "script", 'div hidden'])
    short = " ".join(rng.choices(WORDS, k=rng.randint(1, 5)))
    return f"<{name}><div>{short}</div></{name.split()[0]}>"


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_random_pages(element):
    rng = random.Random(8)
    for _ in range(150):
        parts, wanted = [], []
        for _ in range(rng.randint(3, 12)):
            # Without an article element, only running text tells what belongs together.
            html, text = block(rng, *rng.choice([("p",), ("p",), ("blockquote",), ("h2", 2)] if element != "div" else [("p", 40), ("blockquote", 40)]))
            for wrap in rng.choices(["section", "div"], k=rng.randint(0, 2)):
                html = f"<{wrap}>{html}</{wrap}>"
            parts.append(html)
            wanted.append(text)
            if rng.random() < 0.3:
                parts.append(junk(rng))
        around = ["".join(junk(rng) for _ in range(rng.randint(0, 4))) for _ in range(2)]
        page = f"<html><head><title>t</title></head><body>{around[0]}<{element}>{''.join(parts)}</{element}>{around[1]}</body></html>"
        assert main_text(page) == "\n\n".join(wanted)


@pytest.mark.parametrize("page", [
    '<nav>Home</nav><div class="elementor-widget-container">%s</div>', '<article class="post comments-open">%s</article>',
    '<article class="post category-social">%s</article>', '<form id="aspnetForm"><div>%s</div></form>', '<div class="widget">%s</div>',
])
def test_names_that_mark_nothing(page):
    assert main_text(page % (LONG * 3)).count("harbour") == 12


def test_marking_names():
    assert all(map(marking, ["comments", "site-footer", "related-posts", "ad_slot_2", "Cookie-Banner", "main-nav", "sidebar"]))
    assert not any(map(marking, ["comments-open", "has-sidebar", "elementor-widget-container", "entry-header", "header-image-story", "", "shadow", "2"]))


def test_long_comments_do_not_hide_the_article():
    assert main_text(f"<article>{LONG}</article><div id='comments'>{LONG * 5}</div>").count("harbour") == 4


@pytest.mark.parametrize("unclosed", ["<div>x", "<p>x<b>", "<b><div></b>x<i>", "<div>x</section>", "<article>x"])
def test_unclosed_elements_take_linear_time(unclosed):
    begun = time.process_time()
    assert main_text(unclosed * 100_000)
    assert time.process_time() - begun < 30
