"""Labelled notice templates for widely used public licences. Matching ignores case and punctuation.

Double brackets mark required spans, which distinguish a licence from similar ones and must match word for word.
"""

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with"""

_BSD_ADVERTISING = """[[All advertising materials mentioning]] features or use of this software must display the
following acknowledgement: This product includes software developed by"""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used [[to
endorse or promote products]] derived from this software without specific prior written permission."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of [[the GNU {} Public
License]] as published by the Free Software Foundation, [[either version {}]], or (at your option) any later version"""

# Each entry is (label, licence name, version, version as worded in the licence header).
_GNU_LICENCES = (
    ("gpl-1.0", "General", "1", "1"),
    ("gpl-2.0", "General", "2", "2 of the License"),
    ("gpl-3.0", "General", "3", "3 of the License"),
    ("lgpl-2.0", "Library General", "2", "2 of the License"),
    ("lgpl-2.1", "Lesser General", "2.1", "2.1 of the License"),
    ("lgpl-3.0", "Lesser General", "3", "3 of the License"),
    ("agpl-3.0", "Affero General", "3", "3 of the License"),
)

_CC_LICENCES = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

NOTICES = (
    ("mit", "under the MIT License"),
    ("mit", "under the terms of the MIT License"),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    ("apache-2.0", "Apache License, Version 2.0"),
    (
        "apache-2.0",
        """Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("bsd-2-clause", f"{_BSD_OPENING} [[the distribution. This software is provided]]"),
    ("bsd-3-clause", f"{_BSD_OPENING} the distribution. {_BSD_ENDORSEMENT}"),
    (
        "bsd-4-clause",
        f"{_BSD_OPENING} the distribution. {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]].",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("bsl-1.0", "Boost Software License, Version 1.0"),
    ("epl-1.0", "the terms of the Eclipse Public License v1.0"),
    ("epl-2.0", "the terms of the Eclipse Public License 2.0"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    ("cc0-1.0", "CC0 1.0 Universal"),
    *(
        (label, f"GNU {name} Public License, version {version}")
        for label, name, version, _ in _GNU_LICENCES
    ),
    *(
        (label, _GNU_HEADER.format(name, version))
        for label, name, _, version in _GNU_LICENCES
    ),
    *(
        (f"{short_name}-{version}", f"{wording} {version}")
        for version in _CC_VERSIONS
        for short_name, name in _CC_LICENCES
        for wording in (
            short_name,
            f"Creative Commons {name}",
            f"creativecommons.org/licenses/{short_name.removeprefix('cc-')}",
        )
    ),
)
