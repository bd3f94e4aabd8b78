"""Pages whose markup or structure is unusual.  All pages are made up for the test."""

import pytest

from wxforge.llm.main_text import main_text

STORY = "A long sentence of the story that goes on for a while and says what happened that day."


@pytest.mark.parametrize("page, text", [
    (f"<nav><a href=x>Home</a></nav><article><p>{STORY}</p><ul><li><a href=1>Source one</a><li><a href=2>Source two</a></ul></article>",
     f"{STORY}\nSource one\nSource two"),
    (f"<article><p>{STORY}</p><section id='comments-on-policy'><h2>Comments on policy</h2><p>Few.</p></section></article>",
     f"{STORY}\nComments on policy\nFew."),
    (f"<article><p>{STORY}</p></article><section id='comments'><p>{STORY}</p></section>", STORY),
    ("<nav><a href=x>Home</a></nav><p>Hello world.</p><footer>f</footer>", "Hello world."),
    ("<p>Hi", "Hi"),
    (f"<article><script src='x'/>var a=1;</script><p>{STORY}</p></article>", STORY),
    (f"<article><p>{STORY} <a href=\"x\"\">two</a> <b title='a>b'>three</b></p></article>", f"{STORY} two three"),
    (f"<article><p>{STORY}</p></article><a href=\"x", STORY),
])
def test_whole_articles_without_markup(page, text):
    assert main_text(page) == text
