"""Small labelled pages that the main-text model learns from.

The pages are made up. ``data-mark="main"`` starts main text and
``data-mark="rest"`` ends it again for a part inside; all else is not main text.
"""

S = "A sentence of the story, long enough to be read, with a comma and a full stop. "
LINKS = "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(5))
PARAGRAPHS = f"<p>{S * 3}</p><p>{S}</p><p>{S * 5}<a href='/x'>a source</a>.</p><p>Short one.</p>"

# Where main text stands.
HOLDERS = [
    "article", 'article class="post entry"', 'article itemprop="articleBody"', "main", 'main role="main" id="main"', "section", 'section class="article"', "div",
    'div class="content"', 'div id="content" class="text body"', 'div class="story main"', 'div class="article page"',
]
# What main text is made of.
BODIES = [
    f"<h1>A headline</h1>{PARAGRAPHS}",
    f"<header><h1>A headline</h1></header>{PARAGRAPHS}<h2>A part</h2>{PARAGRAPHS}",
    f"<h1>A headline</h1><p>One.</p>",
    f"<p>{S}</p><ul><li>{S}</li><li>{S * 2}</li><li>Short</li></ul><p>{S}</p><ol><li>{S}</li><li>One</li></ol>",
    f"<h1>A headline</h1><div>{S * 4}</div><div>{S * 2}</div><blockquote><p>{S}</p></blockquote><pre>{S}</pre>",
    f"<h1>A headline</h1><div class='body text'>{PARAGRAPHS}</div><figure><figcaption>{S}</figcaption></figure>",
    f"<h2>A headline</h2><p>{S}</p><table><tbody><tr><th>Name</th><th>Value</th></tr><tr><td>{S}</td><td>12</td></tr></tbody></table><dl><dt>One</dt><dd>{S}</dd></dl>",
]
# What is not main text, as element and content. The mark only matters inside main text.
REST = [
    ("nav", f"<ul>{LINKS}</ul>"), ('div class="menu navigation nav" role="navigation"', f"<ul>{LINKS}</ul>"), ('ul class="menu"', LINKS),
    ('div class="breadcrumb"', '<a href="/">Home</a> &gt; <a href="/a">News</a>'), ('div class="tags pagination"', '<a href="/1">1</a> <a href="/2">2</a>'),
    ('div class="header top masthead" id="header"', f"<p>{S}</p>"), ('header class="site header" role="banner"', f"<a href='/'>The Paper</a><p>{S}</p>"),
    ("header", f"<a href='/'>The Paper</a><p>{S}</p>"), ("header", S),
    ("footer", f"&copy; site &middot; {S}"), ("footer", f"<p>{S}</p>"), ('div class="footer copyright legal" id="footer"', f"<p>{S}</p>"),
    ("aside", S), ("aside", f"<h3>More</h3><p>{S * 2}</p>"), ('div class="sidebar side widget" id="sidebar"', f"<h3>Popular</h3><p>{S}</p><ul>{LINKS}</ul>"),
    ('div class="ad"', S), ('div class="ad ads advert advertisement"', f"<p>{S * 2}</p>"), ('div class="sponsored promo promotion banner"', f"<p>{S}</p>"),
    ('div class="notice"', f"{S}"), ('div class="cookie notice consent gdpr privacy"', f"<p>{S}</p>"), ('div class="alert warning disclaimer notification" role="alert"', f"<p>{S}</p>"),
    ('div class="newsletter subscribe signup popup modal paywall"', f"<p>{S}</p>"), ("form", f"<p>{S}</p><label>Name</label>"), ("form", S), ('form class="search login"', f"<div>{S}</div>"),
    ('section class="comments" id="comments"', f"<h2>Comments</h2><article class='comment'><p>{S * 2}</p></article><div class='comment'><p>{S}</p></div>"),
    ('div class="comments discussion responses replies"', f"<div class='comment reply'><p>{S}</p></div><ol><li><p>{S}</p></li></ol>"), ('div class="comment"', f"<p>{S}</p>"), ('div class="comment"', S),
    ('div class="related recommended more"', f"<h3>More</h3><ul>{LINKS}</ul>"), ('div class="share social"', '<a href="/">Share</a> <a href="/">Post</a>'),
    ("div hidden", f"<p>{S}</p>"), ('div style="display:none"', S),
]


def _element(start: str, inner: str, mark: str) -> str:
    return f'<{start} data-mark="{mark}">{inner}</{start.split()[0]}>'


def labelled_pages() -> list[str]:
    """Every kind of rest once with every kind of holder: around the main text or inside it."""
    pages = [f'<body data-mark="main">{body}</body>' for body in BODIES] * 6 + [f'<html data-mark="main">{S}<p>{S}</p></html>'] * 4
    for k, holder in enumerate(HOLDERS):
        for n, (start, inner) in enumerate(REST):
            body, rest = BODIES[(k + n) % len(BODIES)], _element(start, inner, "rest")
            above, below = (_element(*REST[(n + k + step) % len(REST)], "rest") for step in (7, 17))
            if (k + n) % 5 < 3:
                inside = "".join(_element(*REST[(n + k * step) % len(REST)], "rest") for step in range(1, 1 + (k + n) % 8))
                page = f"{above}{_element(holder, f'{body}{rest}<p>{S}</p>{inside}' if n % 2 else f'<p>{S}</p>{rest}{inside}<p>{S}</p>', 'main')}{below}"
            elif (k + n) % 5 == 3:
                page = f"{above}{rest}{_element(holder, body, 'main')}{below}"
            else:
                page = f"{above}<div class='wrapper container'>{_element(holder, body, 'main')}{rest}</div>{below}"
            pages.append(f"<body>{page}</body>")
    return pages
