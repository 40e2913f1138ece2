from haulwire.cli import main

main()
