from accessmart.cli import main

main()
