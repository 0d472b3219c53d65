"""Reference names and notices used to detect common licences."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence notice and the key phrases required for a match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps licence names, matched anywhere in a document, to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The opening words of each licence's published text or header, and its standard one-line notices.
NOTICES = (
    Notice(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation",
        ("GNU Affero General Public License",),
    ),
    Notice("all-rights-reserved", "All rights reserved.", ("all rights reserved",)),
    Notice(
        "apache", "Licensed under the Apache License, Version 2.0", ("Apache License",)
    ),
    Notice("apache", "SPDX-License-Identifier: Apache-2.0", ("Identifier: Apache",)),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice("bsd", "SPDX-License-Identifier: BSD", ("Identifier: BSD",)),
    Notice("cc-by", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    Notice(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    Notice("cc-by-nc", "Licensed under CC BY-NC", ("CC BY-NC",)),
    Notice(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial",
        ("Creative Commons Attribution-NonCommercial",),
    ),
    Notice("cc-by-nd", "Licensed under CC BY-ND", ("CC BY-ND",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA", ("CC BY-SA",)),
    Notice(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike",
        ("Creative Commons Attribution-ShareAlike",),
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    Notice(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        ("GNU General Public License",),
    ),
    Notice(
        "gpl",
        "licensed under the GNU General Public License",
        ("GNU General Public License",),
    ),
    Notice("gpl", "SPDX-License-Identifier: GPL", ("Identifier: GPL",)),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation",
        ("GNU Lesser General Public License",),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("Permission is hereby granted", "without restriction"),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice("mit", "SPDX-License-Identifier: MIT", ("Identifier: MIT",)),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("Mozilla Public License",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered software", "public domain"),
    ),
)
