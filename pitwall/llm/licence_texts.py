"""Licence names and notices, and the words that may not be missing from each.

``NAMES`` are phrases that name a licence wherever they stand.  ``NOTICES`` are the passages by which
files carry a licence: label, wording, and the key phrases of that wording that a copy must hold.
Wordings of one label may differ; short ones are key phrases as a whole.
"""

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
     and associated documentation files (the "Software"), to deal in the Software without restriction,
     including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
     and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so""",
     ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at""",
     ("except in compliance with the license",)),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU General Public License as published by the Free Software Foundation, either version 3 of the
     License, or (at your option) any later version""",
     ("terms of the gnu general public license", "free software foundation")),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the
     GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of
     the License, or (at your option) any later version""",
     ("gnu lesser general public license", "free software foundation")),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the terms of the
     GNU Affero General Public License as published by the Free Software Foundation, either version 3 of
     the License, or (at your option) any later version""",
     ("gnu affero general public license", "free software foundation")),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer""",
     ("redistribution and use in source and binary forms", "must retain the above copyright notice")),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
     fee is hereby granted, provided that the above copyright notice and this permission notice appear in
     all copies""",
     ("for any purpose with or without fee is hereby granted",)),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at""",
     ("terms of the mozilla public license",)),
    ("epl", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License""",
     ("terms of the eclipse public license",)),
    ("boost", "Distributed under the Boost Software License, Version 1.0", ("boost software license",)),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
     authors be held liable for any damages arising from the use of this software""",
     ("provided as is without any express or implied warranty", "authors be held liable")),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ("free and unencumbered software released into the public domain",)),
    ("cc0", "CC0 1.0 Universal", ("cc0 1 0 universal",)),
    ("cc-by", "Licensed under CC BY 4.0", ("under cc by 4 0",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("under cc by sa 4 0",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("under cc by nc 4 0",)),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ("under cc by nd 4 0",)),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", ("under cc by nc sa 4 0",)),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", ("under cc by nc nd 4 0",)),
    ("cc-by", "Creative Commons Attribution 4.0 International License",
     ("creative commons attribution 4 0 international",)),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License",
     ("creative commons attribution sharealike",)),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License",
     ("creative commons attribution noncommercial 4 0 international",)),
]

#: Identifiers of the tag ``SPDX-License-Identifier`` and their labels.
IDENTIFIERS = {"MIT": "mit", "Apache-2.0": "apache", "GPL-2.0": "gpl", "GPL-3.0": "gpl", "LGPL-2.1": "lgpl",
               "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "ISC": "isc",
               "MPL-2.0": "mpl", "EPL-2.0": "epl", "BSL-1.0": "boost", "Zlib": "zlib", "Unlicense": "unlicense",
               "CC0-1.0": "cc0"}
