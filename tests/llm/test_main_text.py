"""Main text of pages made up for the tests."""

import json

from torquebay.llm import main_text


def texts(page, n=8):
    """Main texts of ``n`` pages of one host; ``page`` makes a page from its number."""
    pages = [page(i) for i in range(n)]
    trees = [main_text.outline(main_text.parse(p)) for p in pages]
    wrapper = main_text.merge_wrappers([json.dumps(t.pack()) for t in trees])
    return [main_text.main_text(p, wrapper) for p in pages]


def words(name, i, n=40):
    return " ".join(f"{name}{i}x{j}" for j in range(n))


def test_text_after_deep_nesting_stays_and_deep_scripts_go():
    def page(i):
        deep = "<div>" * 150 + f"deep{i}<script>var x</script><nav><div>menu{i}</div></nav>" + "</div>" * 150
        return f"<body><article><div><p>{words('first', i)}</p>{deep}</div><p>{words('last', i)}</p></article></body>"

    assert texts(page) == [f"{words('first', i)}\ndeep{i}\n{words('last', i)}" for i in range(8)]


def test_article_split_over_two_blocks_stays_whole():
    def page(i):
        return (f"<body><div id='top'><a href='/'>Home {i}</a></div><div class='page'><div class='lead'><p>{words('lead', i)}</p>"
                f"</div><div class='story'><p>{words('story', i, 60)}</p></div></div><div>All rights reserved</div></body>")

    assert texts(page) == [f"{words('lead', i)}\n{words('story', i, 60)}" for i in range(8)]


def test_names_of_blocks_do_not_hide_the_article():
    def page(i, start="<article>", end="</article>"):
        return (f"<body><div>Today {i}</div><div class='content-sidebar-wrap'><div class='content has-sidebar'>{start}"
                f"<h2 id='cookies'>Baking {i}</h2><p>{words('text', i)}</p><div class='ad'>Buy {i}</div>"
                f"<section id='related-work'><p>{words('work', i)}</p></section>{end}</div>"
                f"<div class='sidebar'><p>{words('side', i)}</p></div></div>"
                f"<div class='comments'><article>{words('comment', i)}</article></div></body>")

    want = [f"Baking {i}\n{words('text', i)}\n{words('work', i)}" for i in range(8)]
    assert texts(page) == want
    assert texts(page, 1) == want[:1]
    assert texts(lambda i: page(i, "<div>", "</div>").replace("<article>", "<p>").replace("</article>", "</p>")) == want
