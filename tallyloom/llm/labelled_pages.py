"""Small pages, written as examples, that teach the main-text model.

``keep`` marks an element whose text and descendants are main text, ``skip``
one where that ends.  Text in no element but the page or its body is main
text unless it is mostly links.  ``T`` stands for a long paragraph, ``M`` for a
sentence and ``S`` for a short phrase.
"""

PAGES = [
    '<body><nav><ul><li><a>S</a></li><li><a>S</a></li><li><a>S</a></li></ul></nav><div class="ad">T</div>'
    '<article keep><h1>S</h1><p>T</p><p>T</p><p>S</p></article><footer>S</footer></body>',
    '<body><header><h1>S</h1><p>T</p></header><main keep><h1>S</h1><p>T</p><ul><li>T</li><li>S</li></ul>'
    '<aside skip><h2>S</h2><p>T</p></aside><p>T</p></main><footer><p>T</p></footer></body>',
    '<body><div id="header"><p>S</p></div><div id="menu"><ul><li><a>S</a></li><li><a>S</a></li></ul></div>'
    '<div id="content" keep><h2>S</h2><p>T</p><p>S</p><blockquote><p>T</p></blockquote></div>'
    '<div id="sidebar"><h3>S</h3><p>T</p><p>T</p></div><div id="footer"><p>T</p></div></body>',
    '<body><div class="cookie notice banner"><p>T</p><form><button>S</button></form></div><article keep><h1>S</h1>'
    '<section><h2>S</h2><p>T</p><p>T</p></section><section><p>T</p></section></article>'
    '<section class="comments" id="comments"><h2>S</h2><div class="comment"><p>T</p></div><div><p>T</p></div>'
    '<ol><li><p>T</p></li></ol></section></body>',
    '<body><article keep><h1>S</h1><p>T</p><div class="advert ads sponsored promo"><p>T</p></div><p>T</p><table>'
    '<tr><td>S</td><td>S</td></tr></table><div class="share social"><a>S</a><a>S</a></div>'
    '<div class="comments discussion"><p>T</p><p>S</p></div><footer skip><p>S</p></footer></article></body>',
    '<body><div class="topbar navigation navbar"><a>S</a><a>S</a></div><div class="post entry article" keep><h1>S</h1>'
    '<div class="text body"><p>T</p><p>T</p><p>S</p></div></div><div class="related recommended"><p>T</p></div>'
    '<div class="widget newsletter subscribe signup"><p>T</p><form><p>T</p></form></div></body>',
    '<body keep><h1>S</h1><p>T</p><p>T</p><p>S</p><form skip><p>T</p><label>S</label></form></body>',
    '<body><div><div><ul><li><a>S</a></li><li><a>S</a></li></ul></div><div class="main story" keep><p>T</p><p>T</p>'
    '<pre>T</pre><dl><dt>S</dt><dd>T</dd></dl></div></div><div role="complementary"><p>T</p></div></body>',
    '<body><header class="site"><nav><a>S</a></nav></header><article keep><header><h1>S</h1><p>S</p></header><p>T</p>'
    '<figure><figcaption>S</figcaption></figure><h3>S</h3><p>T</p><nav skip><a>S</a><a>S</a></nav></article>'
    '<aside><section><h2>S</h2><p>T</p></section></aside></body>',
    '<body><div class="warning alert notification popup modal"><p>T</p></div><main keep><article><h1>S</h1><p>T</p>'
    '<p>T</p></article></main><div class="responses replies"><article class="reply comment"><p>T</p><p>T</p></article>'
    '</div><div class="copyright legal disclaimer"><p>T</p></div></body>',
    '<body><div class="breadcrumb"><a>S</a></div><article keep><h1>S</h1><div><p>T</p><div><p>T</p></div></div>'
    '<section class="comments"><article><p>T</p></article><article><p>T</p></article></section></article></body>',
    '<body><article keep>T</article><div class="ad">S</div><footer>T</footer></body>',
    '<body><article keep><p>S</p></article><nav><p>T</p></nav><div class="sidebar"><article skip><p>T</p></article></div>'
    '<div class="footer"><div><p>T</p></div></div></body>',
    '<p keep>T</p><p keep>T</p><p keep>S</p>',
    '<body><div keep><p>T</p><p>T</p></div><div class="comments"><div><p>T</p></div></div></body>',
    '<body><div class="wrap"><div class="sidebar"><p>T</p></div><div class="article" keep><p>T</p><p>S</p></div></div>'
    '<form><p>T</p></form></body>',
    '<body><nav><ul><li><a>S</a></li><li><a>S</a></li></ul></nav><div class="ad">M</div><article keep><h1>M</h1>'
    '<p>M</p></article><footer>M</footer></body>',
    '<body><nav><ul><li><a>S</a></li></ul></nav><div class="ad">T</div><article keep><h1>S</h1><p>S</p></article>'
    '<footer>S</footer></body>',
    '<body><nav><a>S</a></nav><article keep><h1>M</h1><p>M</p><div class="ad">M</div><p>S</p></article>'
    '<div class="ad">M</div><footer>M</footer></body>',
    '<body><div class="article" keep><p>T</p><div class="ad">T</div><p>M</p><p>M</p></div><footer>T</footer></body>',
    '<p keep>T</p><p keep>M</p>',
    '<body><p keep>M</p><p keep>T</p></body>',
    '<!---->T<!---->',
    '<!---->M<!---->',
    '<!---->S<!---->',
    '<!---->T<br>M<br>T<nav><a>S</a><a>S</a></nav><footer>S</footer>',
    '<!---->S<p keep>T</p><p keep>M</p><nav><a>S</a></nav>',
    '<!---->M<article keep><h1>S</h1><p>T</p></article><div class="ad">T</div><footer>M</footer>',
    '<body><a>S</a><a>S</a><h1 keep>S</h1>T<p keep>T</p><div class="ad">M</div>S<footer>S</footer></body>',
]
