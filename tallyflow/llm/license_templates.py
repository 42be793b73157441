"""Names and standard notices of common public licenses, as officially published."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license. Matching ignores case and punctuation."""

    label: str
    text: str
    is_exact: bool = False
    """True for names, which must match exactly; False for notices, which may be cut or edited."""


BASE_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "gnu general public license", is_exact=True),
    LicenseTemplate("apache", "apache license", is_exact=True),
    LicenseTemplate("cc-by", "cc by", is_exact=True),
    LicenseTemplate("mit", "mit license", is_exact=True),
)

EXTRA_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "gnu affero general public license", is_exact=True),
    LicenseTemplate("lgpl", "gnu lesser general public license", is_exact=True),
    LicenseTemplate("gfdl", "gnu free documentation license", is_exact=True),
    LicenseTemplate("gpl-2.0", "gnu general public license version 2", is_exact=True),
    LicenseTemplate("gpl-3.0", "gnu general public license version 3", is_exact=True),
    LicenseTemplate("apache-2.0", "apache license version 2.0", is_exact=True),
    LicenseTemplate("mpl", "mozilla public license", is_exact=True),
    LicenseTemplate("epl", "eclipse public license", is_exact=True),
    LicenseTemplate("bsd", "bsd license", is_exact=True),
    LicenseTemplate("cc-by", "creative commons attribution", is_exact=True),
    LicenseTemplate("cc-by-nc", "cc by-nc", is_exact=True),
    LicenseTemplate("cc-by-nd", "cc by-nd", is_exact=True),
    LicenseTemplate("cc-by-sa", "cc by-sa", is_exact=True),
    LicenseTemplate("cc0", "cc0 1.0", is_exact=True),
    LicenseTemplate("all-rights-reserved", "all rights reserved", is_exact=True),
)

NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gnu-notice",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose""",
    ),
)

TEMPLATES = BASE_NAME_TEMPLATES + EXTRA_NAME_TEMPLATES + NOTICE_TEMPLATES
