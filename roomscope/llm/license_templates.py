"""Wording of common licences and licence notices, as templates.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose wording that may be
absent.  ``<<var;match="a|b c">>`` stands for one of the listed wordings,
``<<var;most="30">>`` for up to 30 words of any text, such as names and years.
Case, punctuation and line breaks don't matter.
"""

#: What a licence is most often called by, and its label.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

_COPYRIGHT = '<<beginOptional>>Copyright <<var;most="30">><<endOptional>>'
_UNDER = ('<<var;match="licensed|released|distributed|available|published">> under '
          '<<beginOptional>><<var;match="the|a|an">><<endOptional>> <<beginOptional>>terms of the<<endOptional>>')

_BSD_OPENING = _COPYRIGHT + """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var;most="20">> nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var;most="20">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<var;most="20">> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Label and template of each licence text and notice; a label may have several.
TEMPLATES = [
    ("mit", '<<beginOptional>>The MIT License <<beginOptional>>(MIT)<<endOptional>><<endOptional>>' + _COPYRIGHT + """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
<<var;most="20">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("mit", _UNDER + " MIT license"),
    ("isc", _COPYRIGHT + """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;most="20">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""),
    ("bsd-2-clause", _BSD_OPENING + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_OPENING + _BSD_NAMES + _BSD_DISCLAIMER),
    ("apache-2.0", _UNDER + ' Apache license <<beginOptional>>(the "License")<<endOptional>> version 2.0'),
    ("gpl-2.0", _UNDER + " GNU general public license <<beginOptional>>as published by the Free Software Foundation; "
                         "either<<endOptional>> version 2"),
    ("gpl-3.0", _UNDER + " GNU general public license <<beginOptional>>as published by the Free Software Foundation; "
                         "either<<endOptional>> version 3"),
    *[(f"cc-{short.replace(' ', '-')}-4.0",
       _UNDER + f' <<var;match="CC {short}|creative commons {full}">> <<beginOptional>>international<<endOptional>> 4.0')
      for short, full in [("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
                          ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
                          ("by nc nd", "attribution noncommercial noderivatives")]],
    ("proprietary", "all rights reserved"),
]
