"""Labelled pages that train the main-text extractor.

All pages and names are made up. Every text starts with "+" when it belongs to the article and with
"-" when it does not. Pages are put together from parts, so that each kind of article container
meets each kind of menu, notice, advert, sidebar, comment list and footer. Prose stands in adverts
and comments too: where a text lies must count for more than how it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

_LONG = (
    "The committee met again on Tuesday, and after three hours of talks its members agreed that the bridge should stay open through the winter."
)
_MORE = "Nobody had expected the river to rise so early; by noon the lower fields were under water, and the road to the mill was closed."
_ADVERT = "Save up to forty percent on garden tools this week only, with free delivery to your door."
_COMMENT = "I walked past that bridge yesterday and it looked fine to me, so I am not sure why they closed the road at all."

ARTICLES = (
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article class='post'>{}</article></main>",
    "<div class='content'>{}</div>",
    "<div id='main-content'>{}</div>",
    "<div id='content'><div class='post-body'>{}</div></div>",
    "<div class='wrapper'><div class='entry-content'>{}</div></div>",
    "<section class='story'>{}</section>",
    "<div class='article-body'>{}</div>",
    "<div role='main'><section>{}</section></div>",
    "<div class='page'><div class='text'>{}</div></div>",
    "<div>{}</div>",
    "{}",
    "<div class='article'><div class='copy'>{}</div></div>",
    "<table><tr><td>{}</td></tr></table>",
    "<table><tr><td><a>-Home</a> <a>-World</a><br><a>-Sport</a></td><td>{}</td></tr></table>",
)
TEXTS = (
    f"<h1>+River floods the lower town</h1><p>+{_LONG}</p><p>+So it was.</p><p>+{_MORE}</p>",
    f"<h1>+Winter</h1><p>+{_LONG}</p><h2>+What comes next</h2><ul><li>+Close the gates</li><li>+Move the cattle</li></ul><p>+{_MORE}</p>",
    f"<header><h1>+A long night at the mill</h1></header><p>+Rain.</p><blockquote><p>+{_MORE}</p></blockquote><p>+{_LONG}</p>",
    f"<h1>+Notes</h1><p>+{_MORE}</p><table><tr><th>+Day</th><th>+Level</th></tr><tr><td>+Monday</td><td>+3 m</td></tr></table><p>+{_LONG}</p>",
    f"<p>+{_LONG} {_MORE}</p><p>+{_MORE}</p><pre>+level = 3</pre><figure><figcaption>+The old mill in spring</figcaption></figure>",
    f"<h1>+At the mill</h1><p>+Water</p><p>+It rose, and</p><p>+{_LONG}</p><p>+No.</p><p>+The north gate | the south gate | the weir |</p><p>+Later</p>",
    "<h1>+Short news</h1><p>+The bridge is shut</p><p>+Again.</p><p>+All of it</p>",
    "<p>+By noon it was over</p>",
    f"<h1><a>+Where to read on</a></h1><p>+{_LONG}</p><ul><li><a>+The bridge in numbers</a></li><li>+<a>All reports on the mill</a></li></ul><p><a>+A map of the lower fields</a></p><p>+{_MORE}</p>",
)
INSIDE = (
    "",
    f"<div class='ad'>-{_ADVERT}</div>",
    "<aside><h3>-More on this</h3><p>-Ten bridges to see before they close.</p></aside>",
    "<div class='share-buttons social'><a>-Share</a><a>-Post</a></div>",
    "<form><p>-Get our letter every morning.</p><label>-Your address</label><button>-Sign up</button></form>",
    f"<div class='advertisement'><p>-{_ADVERT}</p></div>",
    "<div class='related-posts'><ul><li><a>-The mill in 1900</a></li><li><a>-Floods of the past</a></li></ul></div>",
    "<nav class='toc'><a>-Contents</a></nav>",
    "<div class='newsletter signup'>-Join thousands of readers and never miss a story.</div>",
    "<footer><p>-Filed under weather.</p></footer>",
    f"<div class='advert'>-{_ADVERT}</div>",
    "<div class='cookie-banner'>-We use cookies.</div>",
    f"<div class='comment-section'><p>-{_COMMENT}</p></div>",
    f"<div class='promo-box sponsor'><p>-{_ADVERT}</p></div>",
    "<div class='notice'>-This page is kept for reference only.</div>",
    "<div class='notice'><p>-Our office is closed on public holidays, and letters will be answered in the order in which they came in.</p></div>",
)
BEFORE = (
    "<nav><ul><li><a>-Home</a></li><li><a>-World</a></li></ul></nav>",
    "<header><h1>-The Daily Example</h1><nav><a>-News</a><a>-Sport</a></nav></header>",
    "<div class='header'><p>-The Daily Example, founded to inform.</p></div><div class='menu'><a>-News</a><a>-Sport</a></div>",
    f"<div class='cookie-notice'><p>-We use cookies to give you the best experience on our site.</p><button>-Accept</button></div><div class='ads'>-{_ADVERT}</div>",
    "<div id='navigation' role='navigation'><ul><li><a>-Start</a></li><li><a>-Shop</a></li></ul></div><div class='breadcrumbs'><a>-Home</a> <a>-News</a></div>",
    "<div role='banner' class='masthead'>-The Daily Example</div><div class='alert banner'>-This site will be down for work on Sunday night.</div>",
    f"<div class='sponsored promo'><p>-{_ADVERT}</p></div><div class='search'><form><label>-Search</label></form></div>",
    "<div class='consent popup modal'><p>-By going on you agree to our terms and to the use of cookies.</p></div><div id='topbar'>-Log in</div>",
    "<div id='sidebar' class='widget'><h3>-Popular now</h3><p>-The ten best walks along the river, chosen by our readers.</p></div>",
)
AFTER = (
    "<footer>-© 2020 example.com · All about the town.</footer>",
    f"<section class='comments'><h2>-2 comments</h2><div class='comment'><p>-{_COMMENT}</p></div><div class='comment'><p>-Agreed.</p></div></section><footer><p>-Imprint</p></footer>",
    f"<div id='comments'><ol class='comment-list'><li>-{_COMMENT}</li><li>-{_COMMENT}</li></ol></div><div class='footer'>-Contact us at the old town hall.</div>",
    "<aside class='sidebar'><h3>-Most read</h3><ul><li><a>-Bridge closed</a></li></ul><p>-Our reporters are out in the town every day to bring you the news.</p></aside>",
    f"<div class='responses discussion'><div class='reply'><p>-{_COMMENT}</p></div></div><div id='footer' role='contentinfo'><p>-Terms</p></div>",
    "<div class='recommended'><a>-You may also like the mill</a></div><div class='copyright legal'>-No part of this site may be copied without leave.</div>",
    f"<aside role='complementary'><p>-{_MORE}</p></aside><div class='notice'>-Prices may change without notice.</div>",
    f"<div class='user-reviews feedback'><p>-{_COMMENT}</p></div><footer class='site-footer'><ul><li><a>-About</a></li></ul><p>-{_ADVERT}</p></footer>",
)


def labelled_pages() -> Iterator[str]:
    """A few hundred pages; every two parts of different kinds meet in some of them."""
    for i, article in enumerate(ARTICLES):
        for j, inside in enumerate(INSIDE):
            for k in range(3):
                text = TEXTS[(i + j + k) % len(TEXTS)]
                cut = text.rfind("<p>")
                body = article.format(text[:cut] + inside + text[cut:] if k else text + inside)
                before, after = BEFORE[(i + 2 * j + 4 * k) % len(BEFORE)], AFTER[(3 * i + j + k) % len(AFTER)]
                yield f"<html><body>{before}{body}{after}</body></html>"
