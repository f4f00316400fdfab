"""Jobs that process front-desk requests: stays, folio changes and printed documents."""
