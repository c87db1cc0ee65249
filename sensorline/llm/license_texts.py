"""Common software licences by SPDX identifier: short ones by text, without copyright lines, and long ones by digest."""

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

TEXTS = {
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_AS_IS}",
    "BSD-2-Clause": BSD_START + BSD_AS_IS,
    "BSD-3-Clause": BSD_START + BSD_THIRD + BSD_AS_IS,
    "ISC": f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_AS_IS}",
    "MIT": f"{MIT_GRANT}, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
           f"included in all copies or substantial portions of the Software.\n\n{AS_IS}",
    "MIT-0": f"{MIT_GRANT}.\n\n{AS_IS}",
    "Zlib": ZLIB,
}

#: SHA-256 of the canonical form of longer licence texts, as licenses.canonical gives it.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "6b9c0a508f0873e86bb6307ecc328929a36c0b5e583a91c4198c09fd11227101",
    "CC0-1.0": "1bb8acd63f92a494ce27493757580ec7bd976349bad10bf0bb1d70a5bc8aa8f6",
    "GFDL-1.2": "2c18437590c7e6596b330a5ec0f77aeac45355be4fbe94b964a5c62c763877aa",
    "GFDL-1.3": "8ce54c1a392cd6703aadca814a8cedb7726a15059810c105f3aa8c3f609372aa",
    "GPL-1.0": "3f1f6dbb5ee05700bcebfb3614340969a46f46e3403e82923c222005441cc60f",
    "GPL-2.0": "ae5f3d1d1e05b9f2e3bbb7eb37a3faf1ee43b4939ca46f82402c02b425836ed4",
    "GPL-3.0": "9dfb92e0e8cef27a41d45a5d92081d7dc1f5d6d0f21e8adafa23d70dc75ff72a",
    "LGPL-2.0": "98cac4d767ddf97e014252e6dcd007f88aaae7232b19303fb839d7cf5eaa2b82",
    "LGPL-2.1": "41f721de26ab93a7d2b70e9b09970b3faddd36ee4810155f36378feba8aeb55b",
    "LGPL-3.0": "2d726ace9c4aef092a31bb2907fe7efe35cc99e5724659784f77d45c734b4fdd",
    "MPL-1.1": "3dffb0cfc9339fdfa39e191013865d5248f19701485f642066163c6f56d76106",
    "MPL-2.0": "1e1172c90743f1df33427f8bb95d8f00a922e7f8f41a83cd9b1590ffec1728d9",
}
